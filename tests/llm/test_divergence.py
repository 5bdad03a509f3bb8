"""Tests for the quality rules. Low-quality documents are generated by corrupting synthetic text."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from debtlens.llm import divergence, queries
from debtlens.llm.columns import empty_if_null, select_texts
from debtlens.llm.divergence import (
    QualityRules,
    drop_low_quality,
    js_distance,
    evaluate_quality,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import plain
from tests.llm.corpus import (
    COMMON_WORDS,
    make_documents_df,
    replace_words,
    read_input_rows,
    edge_case_rows,
    generate_text,
)
from tests.samples import make_df

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
CLEAN_DOCS = [(i, generate_text(i, 20 + 10 * i), "en") for i in range(60)]


def test_js_distance_matches_known_values(spark):
    pairs_df = make_df(
        spark,
        "a array<int>, b array<int>",
        [([1, 3], [2, 6]), ([5, 0], [0, 1]), ([1, 0], [1, 1])],
    )
    distances = [
        value
        for (value,) in collect_rows(
            pairs_df.select(js_distance(F.col("a"), F.col("b")))
        )
    ]
    assert distances == pytest.approx([0, 1, 0.557923], abs=1e-6)


def test_base_metrics_for_edge_case_and_repetitive_rows(spark):
    rng = random.Random(5)
    fragments = ["a ", "a ", "a ", "a ", "b\n", "\n", " \n", "#<|\r\n", "\U0001f30d\t"]
    rows = edge_case_rows() + [
        (100 + size, "".join(rng.choices(fragments, k=size))) for size in range(120)
    ]
    expected = [(doc_id, *plain.base_quality_metrics(text)) for doc_id, text in rows]
    quality_df = evaluate_quality(make_documents_df(spark, rows))
    assert_same_rows(quality_df.select(*BASE_COLUMNS), expected)
    assert quality_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_ngrams_differing_by_one_word_are_not_repeats(spark):
    ngram = "a b c d e f g h"
    rows = [
        (position, f"{ngram}\v{replace_words(ngram, position)}")
        for position in range(9)
    ]
    repeats_df = evaluate_quality(make_documents_df(spark, rows)).select(
        "doc_id", "n_repeat_words"
    )
    assert_same_rows(repeats_df, [*((position, 0) for position in range(8)), (8, 16)])


@pytest.mark.usefixtures("cluster_like")
def test_drops_low_quality_documents_using_per_language_references(
    spark, executed_plans
):
    text = generate_text("junk", 600)
    keywords = " ".join(word for word in text.split() if word not in COMMON_WORDS)
    corrupted_texts = [
        text.upper(),
        text.replace(" ", "### "),
        text.replace(" ", " 1234 "),
        keywords,
    ]
    rows = CLEAN_DOCS + [
        (100 + i, corrupted_text, "en")
        for i, corrupted_text in enumerate(corrupted_texts)
    ]
    rows += [(200 + i, generate_text(i, 300).upper(), None) for i in range(12)] + [
        (300, corrupted_texts[1], "rare")
    ]
    docs_df = make_documents_df(spark, rows)
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert {row[0] for row in rows} - {row.doc_id for row in filtered_df.collect()} == {
        100,
        101,
        102,
        103,
    }
    assert not any(
        name in plan
        for plan in executed_plans
        for name in ("InArrow", "Pandas", "EvalPython")
    )


def test_common_words_can_contain_commas(spark):
    rows = CLEAN_DOCS + [
        (100 + doc_id, text.replace("t", "t,"), "commas")
        for doc_id, text, _ in CLEAN_DOCS
    ]
    distances = dict(
        collect_rows(
            evaluate_quality(make_documents_df(spark, rows)).select(
                "doc_id", "word_distance"
            )
        )
    )
    doc_ids = range(3, len(CLEAN_DOCS))
    assert [distances[100 + doc_id] for doc_id in doc_ids] == pytest.approx(
        [distances[doc_id] for doc_id in doc_ids]
    )


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize(
    ("share", "buckets"), [(0.0, 8_192), (0.3, 8_192), (0.3, 2), (1.0, 8_192)]
)
def test_common_words_are_exact_regardless_of_sampling(
    spark, monkeypatch, share, buckets
):
    monkeypatch.setattr(divergence, "_PREVIEW_SHARE", share)
    monkeypatch.setattr(divergence, "_BUCKETS", buckets)
    rows = [
        *CLEAN_DOCS,
        *[(7, "b a a c", None)] * 2,
        (None, "c d", ""),
        (8, None, "blank"),
        (9, " \n", "blank"),
    ]
    rows += [(100 + i, f"w{i % 100} w{99 - i % 100}", "ties") for i in range(200)]
    expected = []
    for lang in ("en", "", "ties"):
        doc_freq = Counter(
            word
            for _, text, doc_lang in rows
            if (doc_lang or "") == lang
            for word in set(text.split())
        )
        expected += [
            (lang, word)
            for word in sorted(doc_freq, key=lambda word: (-doc_freq[word], word))[:5]
        ]
    assert_same_rows(
        divergence._find_common_words(
            select_texts(make_documents_df(spark, rows), empty_if_null("lang")), 5
        ),
        expected,
    )


def test_bucket_tied_with_candidate_word_triggers_recount(spark, monkeypatch):
    candidates_df = make_df(
        spark, "lang string, word string", [("en", "b"), ("de", "b")]
    )
    monkeypatch.setattr(divergence, "_likely_words", lambda df: candidates_df)
    texts_df = make_df(
        spark, "lang string, text string", [("en", "a b"), ("de", "a b"), ("de", "b")]
    )
    assert_same_rows(
        divergence._find_common_words(texts_df, 1), [("en", "a"), ("de", "b")]
    )


def test_rare_words_are_bucketed_before_shuffle(spark, executed_plans):
    rows = [(i, generate_text(i, 60), "en") for i in range(3_000)]
    assert evaluate_quality(
        make_documents_df(spark, rows), QualityRules(common_words=len(COMMON_WORDS))
    ).count() == len(rows)
    word_count_plans = [
        plan for plan in executed_plans if "explode(array_distinct" in plan
    ]
    assert [("Sample" in plan, "bucket" in plan) for plan in word_count_plans] == [
        (True, False),
        (False, True),
    ]


def test_deduplicates_once_for_both_reference_distributions(spark, executed_plans):
    rows = (
        CLEAN_DOCS
        + [(100 + i, CLEAN_DOCS[9][1], "en") for i in range(40)]
        + [(200, None, "en")]
    )
    rows += [
        (300 + i, CLEAN_DOCS[9][1], None)
        for i in range(QualityRules().min_reference_documents)
    ]
    quality_df = evaluate_quality(make_documents_df(spark, rows))
    plan_nodes = [node for plan in executed_plans for node in plan.split("\n\n")]
    assert (
        sum(
            "hashpartitioning(" in node and "word_counts" in node for node in plan_nodes
        )
        == 1
    )
    assert quality_df.where(
        "doc_id >= 200 AND character_distance IS NOT NULL"
    ).isEmpty()
    duplicates_df = quality_df.where("doc_id = 9 OR doc_id BETWEEN 100 AND 199").drop(
        "doc_id"
    )
    assert duplicates_df.count() == 41 and duplicates_df.distinct().count() == 1


def test_word_distance_is_null_for_short_texts(spark):
    quality_df = evaluate_quality(make_documents_df(spark, CLEAN_DOCS))
    assert quality_df.where(
        "(word_distance IS NULL) != (n_words < 50) OR character_distance IS NULL"
    ).isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents_df(spark, [])).isEmpty()


def test_query_agrees_with_held_out_labels(spark, medium_dir):
    quality_df = queries.quality_rules(spark, medium_dir)
    assert_same_rows(
        quality_df.select(*BASE_COLUMNS),
        [
            (row[0], *plain.base_quality_metrics(row[1]))
            for row in read_input_rows(medium_dir)
        ],
    )
    predictions = dict(
        collect_rows(quality_df.where("n_words >= 20").select("doc_id", "kept"))
    )
    labels = [
        row
        for row in read_input_rows(medium_dir, "labels", ["doc_id", "quality"])
        if row[0] in predictions
    ]
    assert sum(predictions[doc_id] == label for doc_id, label in labels) > 0.97 * len(
        labels
    )
