"""Quality classifier based on perplexity under an interpolated modified Kneser-Ney model of trusted text.

Smoothing follows Chen and Goodman (1998). The model stores exact n-gram counts in shards, and the
shard count scales with the trusted corpus. Counts that span shards (unigrams, and contexts that end
in a very frequent word) are aggregated by Spark and joined back. To score a corpus, each token is
shuffled to the shard that owns its n-gram, and the partial scores are summed per document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.llm import ngram_shards
from debtlens.llm.blocks import BLOCK_SCHEMA, rows_to_blocks
from debtlens.llm.columns import empty_if_null, select_texts
from debtlens.llm.gather import (
    limit_arrow_batch_size,
    store,
    materialize_with_cleanup,
    sum_partition_vectors,
)
from debtlens.llm.lookup import bloom_candidates, find_count_cutoff
from debtlens.llm.ngram_shards import (
    CONTEXTS,
    GRAMS,
    MARK,
    TALLIES,
    TOKENS,
    WORDS,
    ShardLayout,
    SmoothingParams,
)
from debtlens.llm.words import expand_group_indices
from debtlens.session import get_shuffle_partitions
from debtlens.sources.storage import IntermediateTableScope, create_small_dataframe

# Maximum number of frequent words to dictionary-encode. This saves space without affecting counts.
_CODED_WORDS = 1 << 18

# Corpora with up to this many tokens are scored in a single pass.
_TOKENS_PER_SWEEP = 1 << 24

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Log-perplexities are rounded up to a multiple of this step before computing quantiles.
_QUANTILE_STEP = 0.001

_WORD_PARTS = "shard long, word long, adjusted long"
_CONTEXT_PARTS = ", ".join(
    f"{name} long" for name in ("shard", "context", "length", "common", *TALLIES)
)
_SUMS = "doc_id long, n_tokens long, log_probability double"


@dataclass(frozen=True)
class NgramModel:
    """Distributed n-gram model: ``grams`` and ``contexts`` hold per-shard blocks, ``words`` one row per word."""

    layout: ShardLayout
    smoothing: SmoothingParams
    grams: DataFrame
    words: DataFrame
    contexts: DataFrame

    @property
    def order(self) -> int:
        return self.layout.order


def select_trusted_documents(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``text`` of all documents in ``trusted_ids``.

    A Bloom filter prefilters the documents map-side, and an id-only anti join finds its false positives.
    No text is shuffled as long as the false positives are few enough for Spark to broadcast.
    """
    ids = trusted_ids.select(F.col("doc_id").cast("long")).dropna()
    key = F.xxhash64("doc_id")
    candidates = bloom_candidates(
        select_texts(docs).dropna(subset="doc_id"), key, ids.select(key)
    )
    false_positives = store(
        candidates.select("doc_id").distinct().join(ids, "doc_id", "left_anti")
    )
    return candidates.join(false_positives, "doc_id", "left_anti")


def sample_trusted_documents(
    docs: DataFrame,
    trusted_ids: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 1 << 23,
) -> DataFrame:
    """Deterministically sample whole documents from ``trusted_ids`` for a trial run, within both size limits."""
    sample_key = F.xxhash64("doc_id")
    ids = trusted_ids.select(F.col("doc_id").cast("long")).dropna().distinct()
    sampled = select_texts(docs).join(
        F.broadcast(ids.orderBy(sample_key).limit(max_documents)), "doc_id"
    )
    sizes = sampled.groupBy(sample_key, "doc_id").agg(F.sum(F.octet_length("text")))
    selected = []
    for _, doc_id, size in sorted(sizes.collect()):
        if size <= max_bytes:
            selected.append({"doc_id": doc_id})
            max_bytes -= size
    return select_texts(docs).join(
        F.broadcast(create_small_dataframe(docs.sparkSession, selected, ids.schema)),
        "doc_id",
    )


def train_ngram_model(
    trusted_docs: DataFrame, order: int = 3, shard_tokens: int = 1 << 19
) -> NgramModel:
    """Train on all of ``trusted_docs``, with one shard per ``shard_tokens`` and at least one per shuffle partition.

    Texts without words are skipped, and duplicate rows are counted each time. If there are no words at all,
    the model assigns probability 1 to every token. The shard count does not affect scores.
    """
    if order < 1:
        raise ValueError("The order of an n-gram model is at least 1.")
    texts = select_texts(trusted_docs).select("text")
    with limit_arrow_batch_size(trusted_docs.sparkSession):
        return _count_ngrams(texts, _choose_layout(texts, order, shard_tokens))


def score_perplexity(
    docs: DataFrame, model: NgramModel, head_size: int = 1 << 18, max_sweeps: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_probability`` (in nats) and ``perplexity`` for each document.

    Counts for the ``head_size`` most frequent words, which most shards need, are shipped in the task closure;
    the rest are joined. A large corpus is scanned in up to ``max_sweeps`` passes, each covering a subset of the
    shards, to limit how many tokens are on disk at once. Neither setting affects scores.

    A document's tokens are all its words plus an end marker. A null or empty text has no
    tokens and a null perplexity. Rows with the same id, including null, are scored as one
    document, so duplicating a row leaves its perplexity unchanged. Empty input returns no rows.
    """
    with limit_arrow_batch_size(docs.sparkSession):
        sums = materialize_with_cleanup(
            docs.sparkSession,
            partial(_sum_scores, select_texts(docs), model, head_size, max_sweeps),
        )
    return sums.withColumn(
        "perplexity", F.exp(-F.try_divide("log_probability", "n_tokens"))
    )


def classify_by_perplexity(
    docs: DataFrame, model: NgramModel, keep_quantile: float = 0.9
) -> DataFrame:
    """Return each document's score with its ``lang``, the per-language ``threshold`` and a ``kept`` flag.

    The threshold is the ``keep_quantile`` of perplexity over all documents in the language, rounded up by
    at most 0.1%. Documents tied at the threshold are kept; documents without words are not. A null ``lang``
    is treated as ``""``, and rows with the same id use whichever of their languages sorts first.
    """
    doc_langs = docs.select(
        F.col("doc_id").cast("long").alias("id"), empty_if_null("lang")
    )
    languages = doc_langs.groupBy("id").agg(F.min("lang").alias("lang"))
    scores = (
        score_perplexity(docs, model)
        .join(languages, F.col("doc_id").eqNullSafe(F.col("id")))
        .drop("id")
    )
    scores = store(scores).withColumn(
        "step", F.ceil(F.log("perplexity") / _QUANTILE_STEP)
    )

    # Each task builds a per-language histogram of steps, whose size is bounded regardless of the document count.
    cutoff = F.expr(
        f"percentile_disc({float(keep_quantile)}) WITHIN GROUP (ORDER BY step)"
    )
    cutoffs = store(scores.groupBy("lang").agg(cutoff.alias("limit")))
    return scores.join(cutoffs, "lang", "left").select(
        "doc_id",
        "lang",
        "n_tokens",
        "log_probability",
        "perplexity",
        F.exp(F.col("limit") * _QUANTILE_STEP).alias("threshold"),
        F.coalesce(F.col("step") <= F.col("limit"), F.lit(False)).alias("kept"),
    )


def _sums(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in values))


def _lookup_requested_keys(
    requests: DataFrame, totals: DataFrame, key: str, values: Sequence[str]
) -> DataFrame:
    """Look up the ``values`` for every ``key`` a shard requested and materialize them as blocks."""
    # A broadcast join would fuse the Python steps on either side into one task, running two workers per core.
    joined = requests.select("shard", key).join(totals.hint("merge"), key)
    return store(
        joined.select("shard", key, *values).mapInArrow(rows_to_blocks, BLOCK_SCHEMA)
    )


def _choose_layout(texts: DataFrame, order: int, shard_tokens: int) -> ShardLayout:
    with IntermediateTableScope(texts.sparkSession) as scope:
        counts = store(
            _sums(
                texts.mapInArrow(ngram_shards.count_words, "word long, count long"),
                ["word"],
                ["count"],
            )
        )
    is_marker = F.col("word") == MARK
    n_tokens, n_markers = (
        total or 0
        for total in counts.agg(
            F.sum("count"), F.sum(F.when(is_marker, F.col("count")))
        ).first()
    )
    frequent = counts.filter(
        ~is_marker & (F.col("count") > find_count_cutoff(counts, _CODED_WORDS))
    ).toArrow()
    scope.remove()
    ranked = frequent.sort_by([("count", "descending"), ("word", "ascending")])
    n_shards = max(
        get_shuffle_partitions(texts.sparkSession), math.ceil(n_tokens / shard_tokens)
    )
    frequencies = np.append(n_markers, ranked["count"].to_numpy()) / max(n_tokens, 1)
    return ShardLayout(
        order, n_shards, ranked["word"].to_numpy().view(np.uint64), frequencies
    )


def _count_ngrams(texts: DataFrame, layout: ShardLayout) -> NgramModel:
    order = layout.order
    gram_blocks = texts.mapInArrow(
        partial(ngram_shards.deal_grams, layout=layout), BLOCK_SCHEMA
    )
    by_shard = gram_blocks.repartitionById(
        layout.n_shards, "shard"
    ).sortWithinPartitions("shard")
    grams = store(by_shard.mapInArrow(ngram_shards.merge_grams, BLOCK_SCHEMA))

    word_partials = grams.mapInArrow(
        partial(ngram_shards.word_parts, order=order), _WORD_PARTS
    )
    words = store(_sums(word_partials, ["word"], ["adjusted"]))

    context_partials = grams.mapInArrow(
        partial(ngram_shards.context_parts, order=order, n_split=layout.n_split),
        _CONTEXT_PARTS,
    )
    with IntermediateTableScope(texts.sparkSession) as scope:
        totals = store(
            _sums(context_partials, ["context", "length", "common"], TALLIES)
        )
    contexts = _lookup_requested_keys(context_partials, totals, "context", TALLIES)
    smoothing = _smoothing(order, grams, words, totals.filter("common = 1"))
    scope.remove()
    return NgramModel(layout, smoothing, grams, words, contexts)


def _estimate_discounts(count_freqs: Sequence[float]) -> list[float]:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the counts of counts for 1 to 4."""
    if all(count_freqs):
        scale = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
        estimates = [
            k - (k + 1) * scale * count_freqs[k] / count_freqs[k - 1] for k in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return [0.0, *estimates]
    return [0.0, *_FALLBACK_DISCOUNTS]


def _smoothing(
    order: int, grams: DataFrame, words: DataFrame, common_contexts: DataFrame
) -> SmoothingParams:
    """Compute the global smoothing parameters.

    Unigram probabilities are interpolated with a uniform distribution over the vocabulary plus the unknown word.
    """
    count_exprs = (F.count_if(F.col("adjusted") == k) for k in range(1, 5))
    n_words, total, *count_freqs = words.agg(
        F.count("*"), F.sum("adjusted"), *count_exprs
    ).first()
    higher_order_freqs = sum_partition_vectors(
        grams, partial(ngram_shards.count_rare_grams, order=order), 4 * (order - 1)
    )
    discounts = np.array(
        [
            _estimate_discounts(counts)
            for counts in [count_freqs, *higher_order_freqs.reshape(-1, 4)]
        ]
    )
    stats = np.array(
        [
            total or 1,
            count_freqs[0],
            count_freqs[1],
            n_words - count_freqs[0] - count_freqs[1],
        ]
    )
    unknown_prob = (
        ngram_shards.compute_backoff_weights(stats, discounts[0]) / (n_words + 1)
        if n_words
        else 1.0
    )

    # Safe to collect: there are fewer split words than shard buckets.
    common = np.stack(
        common_contexts.select("context", "length", *TALLIES).toArrow().columns
    )
    backoffs = ngram_shards.compute_backoff_weights(common[2:], discounts[common[1]].T)
    return SmoothingParams(
        discounts, total or 1, unknown_prob, common[0].view(np.uint64), np.log(backoffs)
    )


def _sum_scores(
    texts: DataFrame, model: NgramModel, head_size: int, max_sweeps: int
) -> DataFrame:
    """Return each document's token count and log-probability.

    To reduce skew, hot shards are replicated and their tokens are spread across the replicas.
    """
    spark, layout = texts.sparkSession, model.layout
    head, tail = _split_word_counts(
        model, max(layout.n_split, min(head_size, layout.n_codes))
    )
    tables = {GRAMS: model.grams, WORDS: tail, CONTEXTS: model.contexts}
    counts = reduce(
        DataFrame.unionByName,
        (table.withColumn("kind", F.lit(kind)) for kind, table in tables.items()),
    )
    score = partial(
        ngram_shards.score_tokens,
        n_split=layout.n_split,
        smoothing=model.smoothing,
        head=head,
    )

    shard_load = sum_partition_vectors(
        texts, partial(ngram_shards.count_demand, layout=layout), layout.n_shards
    )
    n_tokens = max(shard_load.sum(), 1)
    copies = np.ceil(
        shard_load
        / (2 * n_tokens)
        * max(layout.n_shards, get_shuffle_partitions(spark))
    ).astype(np.int64)
    pass_ids = (
        (np.cumsum(shard_load) - shard_load)
        * min(max_sweeps, math.ceil(n_tokens / _TOKENS_PER_SWEEP))
        // n_tokens
    )
    totals = texts.select(
        "doc_id",
        F.lit(0).cast("long").alias("n_tokens"),
        F.lit(0.0).alias("log_probability"),
    )
    n_groups = int(np.bincount(pass_ids.astype(np.int64), copies).max())
    pass_results = []
    for pass_id in np.unique(pass_ids[copies > 0]):
        blocks = _colocate_tokens_and_counts(
            texts, counts, layout, np.where(pass_ids == pass_id, copies, 0)
        )
        partials = blocks.mapInArrow(
            partial(score, n_groups=n_groups), BLOCK_SCHEMA
        ).repartitionById(n_groups, "shard")
        pass_results.append(
            store(
                partials.mapInArrow(
                    partial(ngram_shards.merge_scores, n_groups=n_groups), BLOCK_SCHEMA
                )
            )
        )
    if pass_results:
        grouped = reduce(DataFrame.unionByName, pass_results).repartitionById(
            n_groups, "shard"
        )
        totals = totals.unionByName(grouped.mapInArrow(ngram_shards.score_rows, _SUMS))
    return _sums(totals, ["doc_id"], ["n_tokens", "log_probability"])


def _split_word_counts(
    model: NgramModel, head_size: int
) -> tuple[np.ndarray, DataFrame]:
    """Split adjusted word counts into a local array for codes below ``head_size`` and per-shard blocks for the rest."""
    frequent = model.words.filter(F.col("word").between(0, head_size - 1)).toArrow()
    head = np.zeros(head_size, np.int64)
    head[frequent["word"].to_numpy()] = frequent["adjusted"].to_numpy()
    get_tail_words = partial(
        ngram_shards.word_parts, order=model.order, head_size=head_size
    )
    return head, _lookup_requested_keys(
        model.grams.mapInArrow(get_tail_words, _WORD_PARTS),
        model.words,
        "word",
        ["adjusted"],
    )


def _colocate_tokens_and_counts(
    texts: DataFrame, counts: DataFrame, layout: ShardLayout, copies: np.ndarray
) -> DataFrame:
    """Build one partition per shard replica in ``copies``: the shard's counts, followed by the replica's tokens."""
    shards = expand_group_indices(copies)[0].astype(np.int32)
    replicas = pa.table(
        {"shard": shards, "copy": np.arange(len(shards), dtype=np.int32)}
    )
    replicated = counts.join(
        F.broadcast(texts.sparkSession.createDataFrame(replicas)), "shard"
    )
    tokens = texts.mapInArrow(
        partial(ngram_shards.deal_tokens, layout=layout, copies=copies), BLOCK_SCHEMA
    )
    blocks = tokens.withColumn("kind", F.lit(TOKENS)).unionByName(
        replicated.drop("shard").withColumnRenamed("copy", "shard")
    )
    return blocks.repartitionById(len(shards), "shard").sortWithinPartitions(
        "shard", "kind"
    )
