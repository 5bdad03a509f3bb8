"""Tests for the perplexity classifier against a recursive Kneser-Ney reference implementation."""

import math
import random
import re
from collections import Counter, defaultdict
from functools import partial

import pytest

from debtlens.llm import kneser_ney, lookup, ngram_shards, queries
from debtlens.llm.kneser_ney import (
    classify_by_perplexity,
    score_perplexity,
    train_ngram_model,
    sample_trusted_documents,
)
from debtlens.session import session_settings
from tests.comparison import (
    assert_same_rows,
    get_query_plan,
    collect_rows,
    get_plan_operators,
)
from tests.llm import plain
from tests.llm.corpus import (
    make_documents_df,
    read_input_rows,
    edge_case_rows,
    generate_text,
)


def zipf_text(seed, length=60):
    ranks = range(1, 400)
    return " ".join(
        f"w{rank}"
        for rank in random.Random(seed).choices(
            ranks, [rank**-1.2 for rank in ranks], k=length
        )
    )


def padded_ngrams(text, order):
    return plain.sliding_windows(
        ["<s>"] * (order - 1) + plain.words(text) + ["</s>"], order
    )


def fit_reference_model(texts, order):
    """Fit an interpolated modified Kneser-Ney model and return a function from n-gram to P(last word | context)."""
    counts = {
        order: Counter(ngram for text in texts for ngram in padded_ngrams(text, order))
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter()
        for ngram, count in counts[length + 1].items():
            counts[length][ngram[1:]] += count if ngram[1] == "<s>" else 1
    discounts = {}
    counts_by_context = defaultdict(list)
    for length, ngram_counts in counts.items():
        n = Counter(ngram_counts.values())
        discounts[length] = [0, 0.5, 1, 1.5]
        if all(n[k] for k in range(1, 5)):
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            discounts[length] = (
                [0, *estimates] if min(estimates) > 0 else discounts[length]
            )
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    def probability(ngram):
        if not ngram:
            return 1 / (len(counts[1]) + 1)
        context_counts = counts_by_context.get(ngram[:-1])
        count = counts[len(ngram)][ngram]
        discount = discounts[len(ngram)]
        if not context_counts:
            return probability(ngram[1:])
        backoff_mass = sum(discount[min(c, 3)] for c in context_counts)
        return (
            count - discount[min(count, 3)] + backoff_mass * probability(ngram[1:])
        ) / sum(context_counts)

    return probability


TRUSTED_TEXTS = [zipf_text(seed) for seed in range(60)]


@pytest.fixture(scope="module")
def model(spark):
    return train_ngram_model(
        make_documents_df(spark, [*enumerate(TRUSTED_TEXTS), (None, None)])
    )


def test_reference_model_probabilities_sum_to_one():
    probability = fit_reference_model(TRUSTED_TEXTS, 3)
    vocabulary = {word for text in TRUSTED_TEXTS for word in text.split()} | {
        "</s>",
        "unknown",
    }
    for context in [("<s>", "<s>"), ("w1", "w2"), ("new", "w1")]:
        assert sum(
            probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize(("order", "head_size"), [(1, 20), (2, 0), (3, 50), (5, 10**6)])
def test_scores_match_reference_for_any_head_size(spark, order, head_size):
    texts = [
        TRUSTED_TEXTS[0],
        zipf_text("held out", 300),
        "w1",
        "never seen w1 w2 w1 w1 before",
    ]
    probability = fit_reference_model(TRUSTED_TEXTS, order)
    model = train_ngram_model(
        make_documents_df(spark, list(enumerate(TRUSTED_TEXTS))), order
    )
    scores = score_perplexity(
        make_documents_df(spark, list(enumerate(texts))), model, head_size
    )
    expected = [
        sum(math.log(probability(ngram)) for ngram in padded_ngrams(text, order))
        for text in texts
    ]
    assert_same_rows(scores.select("doc_id", "log_probability"), enumerate(expected))


def test_threshold_is_per_language_and_inclusive(spark, model):
    rows = [(doc_id, zipf_text(f"held out {doc_id}"), "en") for doc_id in range(9)] + [
        (9, generate_text(1, 60), "en")
    ]
    rows += [(doc_id, generate_text(1, 60), "xx") for doc_id in range(10, 20)]
    classified = classify_by_perplexity(
        make_documents_df(spark, rows), model, keep_quantile=0.9
    )
    assert collect_rows(classified.filter("NOT kept").select("doc_id")) == [(9,)]
    assert classified.filter("kept != (perplexity <= threshold)").isEmpty()


def test_edge_case_rows(spark, model):
    rows_by_id = {
        row.doc_id: row
        for row in classify_by_perplexity(
            make_documents_df(spark, edge_case_rows()), model
        ).collect()
    }
    assert set(rows_by_id) == {doc_id for doc_id, _ in edge_case_rows()}
    for empty_doc in map(rows_by_id.get, (1, 2, 3)):
        assert (empty_doc.n_tokens, empty_doc.perplexity, empty_doc.kept) == (
            0,
            None,
            False,
        )
    assert (
        rows_by_id[7].perplexity
        == pytest.approx(rows_by_id[-6].perplexity)
        == rows_by_id[None].perplexity
    )
    assert (rows_by_id[10].n_tokens, rows_by_id[10].lang) == (200_001, "")


def test_empty_scoring_and_training_inputs(spark, model):
    assert classify_by_perplexity(make_documents_df(spark, []), model).isEmpty()
    empty_model = train_ngram_model(make_documents_df(spark, []), order=2)
    assert (
        score_perplexity(make_documents_df(spark, [(1, "a b")]), empty_model)
        .first()
        .perplexity
        == 1
    )


def test_sample_respects_document_and_byte_limits_without_truncating(spark):
    docs = make_documents_df(
        spark, [(doc_id, "x" * 100) for doc_id in range(50)] + [(50, "x" * 9_999)]
    )
    trusted = docs.filter("doc_id >= 20")
    assert sample_trusted_documents(docs, trusted, max_documents=7).count() == 7
    sample = collect_rows(sample_trusted_documents(docs, trusted, max_bytes=1_050))
    assert len(sample) == 10 and all(
        20 <= doc_id < 50 and len(text) == 100 for doc_id, text in sample
    )


def test_query_rejects_most_low_quality_documents(spark, medium_dir):
    kept_by_id = dict(
        collect_rows(
            queries.perplexity_filter(spark, medium_dir).select("doc_id", "kept")
        )
    )
    low_quality_kept = [
        kept_by_id[doc_id]
        for doc_id, quality in read_input_rows(
            medium_dir, "labels", ["doc_id", "quality"]
        )
        if not quality
    ]
    assert len(kept_by_id) == len(read_input_rows(medium_dir))
    assert sum(kept_by_id.values()) >= 0.89 * len(kept_by_id) and sum(
        low_quality_kept
    ) < 0.5 * len(low_quality_kept)


def test_query_trains_on_all_trusted_documents(spark, tmp_path):
    # Pad the synthetic words so that the trusted texts total 10 MB.
    texts = [
        " ".join(word + "x" * 160 for word in zipf_text(seed, 3).split())
        for seed in range(150)
    ]
    rows = [(doc_id, texts[doc_id % 140]) for doc_id in range(21_000)] + list(
        enumerate(texts[140:], 21_000)
    )
    labels = spark.range(21_008).selectExpr(
        "id AS doc_id", "int(id < 21004) AS quality", "int(id >= 21000) AS toxic"
    )
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    probability = fit_reference_model([text for _, text in rows[:21_000]], 3)
    expected = {
        text: sum(math.log(probability(ngram)) for ngram in padded_ngrams(text, 3))
        for text in texts
    }
    scores = queries.perplexity_filter(spark, str(tmp_path)).select(
        "doc_id", "log_probability"
    )
    assert dict(scores.collect()) == pytest.approx(
        {doc_id: expected[text] for doc_id, text in rows}, rel=1e-9
    )


def test_scores_are_invariant_to_sharding_sweeps_and_word_encoding(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_CODED_WORDS", 30)
    monkeypatch.setattr(kneser_ney, "_TOKENS_PER_SWEEP", 100)
    texts = {
        -1: TRUSTED_TEXTS[0],
        2**40: zipf_text("held out", 900),
        2**24 - 1: "w1 w2 " * 300,
        0: "w1 never w2 w1 seen",
    }
    probability = fit_reference_model(TRUSTED_TEXTS, 4)
    model = train_ngram_model(
        make_documents_df(spark, list(enumerate(TRUSTED_TEXTS))),
        order=4,
        shard_tokens=183,
    )
    assert model.layout.n_shards == 20 and model.layout.n_split > 3
    scores = score_perplexity(
        make_documents_df(spark, list(texts.items())), model, max_sweeps=3
    )
    expected = [
        sum(math.log(probability(ngram)) for ngram in padded_ngrams(text, 4))
        for text in texts.values()
    ]
    assert_same_rows(scores.select("doc_id", "log_probability"), zip(texts, expected))


def test_duplicate_and_null_trusted_ids_add_no_rows(spark):
    docs = make_documents_df(
        spark, [(1, "a"), (1, "a"), (2, "b"), (None, "c"), (3, None)]
    )
    ids = spark.createDataFrame([(1,), (1,), (None,), (3,), (4,)], "doc_id long")
    assert_same_rows(
        kneser_ney.select_trusted_documents(docs, ids), [(1, "a"), (1, "a"), (3, "")]
    )


def test_trusted_selection_does_not_shuffle_text_when_ids_exceed_broadcast_threshold(
    spark,
):
    docs = spark.range(40_000).selectExpr("id AS doc_id", "string(id) AS text")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        trusted = kneser_ney.select_trusted_documents(
            docs, docs.filter("doc_id % 2 = 0")
        )
        plan = get_query_plan(trusted)
        assert_same_rows(
            trusted, [(doc_id, str(doc_id)) for doc_id in range(0, 40_000, 2)]
        )
    assert "MapInArrow" not in plan and not re.search(
        r"\) Exchange\nInput .*text#", plan
    )


def test_trusted_selection_excludes_bloom_filter_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        kneser_ney, "bloom_candidates", partial(lookup.bloom_candidates, max_bytes=16)
    )
    docs = make_documents_df(spark, [(i or None, "a") for i in range(600)])
    trusted = kneser_ney.select_trusted_documents(docs, docs.filter("doc_id >= 300"))
    assert_same_rows(trusted, [(doc_id, "a") for doc_id in range(300, 600)])


def test_tasks_use_one_python_worker_and_small_arrow_batches(
    spark, monkeypatch, executed_plans
):
    count_words = ngram_shards.count_words

    def count_words_with_batch_limit(batches):
        for batch in batches:
            if batch.nbytes > 5_000_000:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from count_words([batch])

    monkeypatch.setattr(ngram_shards, "count_words", count_words_with_batch_limit)
    docs = spark.range(120, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('x', 100000) || ' ' || id AS text"
    )
    assert score_perplexity(docs, train_ngram_model(docs)).count() == 120
    for plan in executed_plans:
        assert all(
            stage.count("MapInArrow") <= 1
            for stage in " ".join(get_plan_operators(plan)).split(" Exchange ")
        )


def test_per_shard_partial_sums_are_not_emitted_as_rows(spark, model, monkeypatch):
    docs = make_documents_df(
        spark, [(doc_id, zipf_text(doc_id, 300)) for doc_id in range(50)]
    )
    map_in_arrow = type(docs).mapInArrow
    row_counts = []

    def map_in_arrow_spy(self, *args):
        result = map_in_arrow(self, *args)
        if "log_probability" in result.columns:
            row_counts.append(result.count())
        return result

    monkeypatch.setattr(type(docs), "mapInArrow", map_in_arrow_spy)
    score_perplexity(docs, model)
    assert model.layout.n_shards > 1 and row_counts == [50]
