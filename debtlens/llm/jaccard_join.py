"""Exact Jaccard similarity join on word shingles, with near-duplicate clustering by connected components.

Signature trees find the similar pairs. A single tree over the whole corpus would prune poorly because the
bitmaps near its root would saturate, so the corpus is first split into candidate groups. No pairs are
lost: similar sets must share some of their rarest shingles (prefix filtering; Chaudhuri et al.,
2006). Shingles are compared by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import batched, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtlens.llm.columns import select_texts, exclude_doc_ids
from debtlens.llm.gather import store, materialize_with_cleanup, sum_partition_vectors
from debtlens.llm.signature_tree import TokenSet, all_links, spanning_links
from debtlens.llm.skew import salted_join
from debtlens.llm.words import (
    counts_to_offsets,
    chain,
    list_array,
    expand_group_indices,
    find_runs,
    sliding_reduce,
    split_words,
    iter_text_chunks,
)
from debtlens.operators.graph import connected_components, relabel
from debtlens.session import get_shuffle_partitions

# Similar sets must have similar sizes, so sizes are bucketed by powers of this ratio.
_SIZE_RATIO = 1.5

# When sizing blocks, a document counts once per this many shingles, rounded up.
_SHINGLES_PER_DOCUMENT = 2048

_LINKS_PER_BATCH = 10_000
_SHINGLE_SET_SCHEMA = "doc_id long, n_shingles long, digest binary, smallest_partner long, needed long, prefix array<long>"


class _Corpus(NamedTuple):
    """Set signatures, exact duplicates mapped to their ``first`` id, candidate groups, and a block-linking function."""

    sets: DataFrame
    copies: DataFrame
    neighbours: DataFrame
    traverse: Callable[[DataFrame], DataFrame]


def find_similarity_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_documents: int = 512,
    sketch_cells: int = 1 << 20,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    Each document is a set of shingles of ``shingle_words`` words, with ASCII letters lowercased; a shorter
    text is one shingle. Documents are linked if their Jaccard similarity is at least ``threshold``.
    Identical sets are deduplicated to one representative, and pairs that are already connected are
    skipped, so the cost of a duplicate cluster is linear in its size.

    Each signature tree holds about ``block_documents`` documents. ``sketch_cells`` is the number of counters
    used to estimate shingle frequencies. Neither affects the result.

    Texts are never truncated. A null or empty text has an empty set and matches nothing.
    Rows with the same id are treated as one document, linked if any of its texts matches. A row with a
    null id matches nothing and has a null component.
    """
    signatures, exact_duplicates, candidate_groups, find_links = _prepare_corpus(
        docs, shingle_words, threshold, sketch_cells, spanning_links
    )

    # Replicate each group's first document to all its blocks, since the others are most likely duplicates of it.
    block_counts = store(
        candidate_groups.groupBy("home").agg(
            _count_blocks(F.lit(True), block_documents).alias("blocks")
        )
    )
    hashed_block = F.array(F.pmod(F.xxhash64("doc_id"), "blocks"))
    block_ids = F.when(
        F.col("doc_id") == F.col("home"), F.expr("sequence(0, blocks - 1)")
    ).otherwise(hashed_block)
    assignments = candidate_groups.join(block_counts, "home").select(
        "home", "doc_id", F.explode(block_ids).alias("block")
    )
    links = find_links(
        assignments.withColumns(
            {"label": F.col("doc_id"), "other": F.col("block"), "pair": F.col("block")}
        )
    )
    labels = connected_components(links.union(exact_duplicates))

    multi_block_groups = block_counts.filter("blocks > 1")
    if not multi_block_groups.isEmpty():
        labelled = _with_labels(
            candidate_groups.join(multi_block_groups, "home", "left_semi"),
            labels,
            "label",
        )
        merged = connected_components(
            find_links(_build_block_pairs(store(labelled), block_documents))
        )
        labels = relabel(labels.union(merged.select("node", "node")).distinct(), merged)
    return _with_labels(
        signatures.select("doc_id", "n_shingles"), labels, "component_id"
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_documents: int = 512,
    sketch_cells: int = 1 << 20,
) -> DataFrame:
    """Return the pairs underlying ``find_similarity_components`` as ``doc_id``, a larger ``other_id`` and ``same_set``.

    An exact duplicate is paired only with the first document that has the same set, which represents it in all
    other pairs. Every similar pair of distinct sets is returned, so near duplicates can produce very large output.
    """
    _, exact_duplicates, candidate_groups, find_links = _prepare_corpus(
        docs, shingle_words, threshold, sketch_cells, all_links
    )
    links = find_links(
        _build_block_pairs(
            candidate_groups.withColumn("label", F.col("doc_id")), block_documents
        )
    ).distinct()
    exact_pairs = exact_duplicates.filter("first < doc_id").select(
        "first", "doc_id", F.lit(True)
    )
    return (
        links.select("*", F.lit(False))
        .union(exact_pairs)
        .toDF("doc_id", "other_id", "same_set")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping the document with the smallest id in each connected component.

    If several rows share that id, the one whose text sorts first is kept. All rows with a null id are kept.
    """

    def find_duplicate_ids() -> DataFrame:
        components = find_similarity_components(docs, shingle_words, threshold)
        is_non_canonical = F.max(F.col("doc_id") != F.col("component_id")).alias(
            "later"
        )
        id_stats = (
            components.dropna(subset="doc_id")
            .groupBy("doc_id")
            .agg(is_non_canonical, F.count("*").alias("rows"))
        )
        return id_stats.filter("later OR rows > 1")

    duplicate_ids = materialize_with_cleanup(docs.sparkSession, find_duplicate_ids)
    retained_docs = exclude_doc_ids(docs, duplicate_ids)
    repeated_canonical_ids = duplicate_ids.filter("NOT later").select("doc_id")
    if repeated_canonical_ids.isEmpty():
        return retained_docs
    tied_rows = docs.select("doc_id", F.struct("*").alias("doc")).join(
        repeated_canonical_ids, "doc_id"
    )
    return retained_docs.union(
        tied_rows.groupBy("doc_id")
        .agg(F.min_by("doc", F.struct("doc.text")).alias("doc"))
        .select("doc.*")
    )


def _prepare_corpus(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    sketch_cells: int,
    find: Callable,
) -> _Corpus:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle has at least one word, and the threshold lies above 0 and at most at 1."
        )
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    texts = select_texts(docs)
    count_shingles = partial(_count_shingles, size=shingle_words, cells=sketch_cells)
    counts = sum_partition_vectors(texts.select("text"), count_shingles, sketch_cells)
    log_frequencies = (
        2 * np.log2(np.maximum(counts / max(counts.mean(), 1), 1))
    ).astype(np.uint8)
    compute_signatures = partial(
        _compute_set_signatures,
        size=shingle_words,
        threshold=threshold_ratio,
        commonness=log_frequencies,
    )
    signatures = store(texts.mapInArrow(compute_signatures, _SHINGLE_SET_SCHEMA))

    valid_signatures = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = store(
        valid_signatures.groupBy("digest").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("count")
        )
    )
    exact_duplicates = salted_join(
        valid_signatures.select("doc_id", "digest"),
        representatives.filter("count > 1"),
        "digest",
        spread_by="doc_id",
    )
    candidate_groups = _build_candidate_groups(
        valid_signatures.join(
            representatives.selectExpr("digest", "first AS doc_id"),
            ["digest", "doc_id"],
        )
    )
    # The id set grows with the corpus, so it is never broadcast; a shuffle hash join avoids sorting all the texts.
    candidate_texts = store(
        texts.join(candidate_groups.hint("shuffle_hash"), "doc_id", "left_semi")
    )
    link = partial(
        _link_blocks, size=shingle_words, find=partial(find, threshold=threshold_ratio)
    )
    return _Corpus(
        signatures,
        exact_duplicates.select("doc_id", "first"),
        candidate_groups,
        partial(_link_block_pairs, candidate_texts, link),
    )


def _build_candidate_groups(signatures: DataFrame) -> DataFrame:
    """Return (``home``, ``doc_id``, ``n_shingles``) rows such that any two similar sets share a ``home`` group key."""
    postings = signatures.select(
        "doc_id",
        "n_shingles",
        "smallest_partner",
        "needed",
        F.explode("prefix").alias("token"),
    )
    shared_postings = postings.join(
        _first_doc_per_shared_key(postings, "token").select("token"), "token"
    )
    postings_by_doc = shared_postings.groupBy(
        "doc_id", "n_shingles", "smallest_partner", "needed"
    )
    candidates = store(
        postings_by_doc.agg(F.collect_set("token").alias("tokens")).filter(
            F.size("tokens") >= F.col("needed")
        )
    )

    # Each pair is matched in the size bucket of its smaller set.
    min_bucket, max_bucket = (
        F.floor(F.log(_SIZE_RATIO, size)) for size in ("smallest_partner", "n_shingles")
    )
    bucketed = candidates.withColumn(
        "size_class", F.explode(F.sequence(min_bucket, max_bucket))
    )
    bucketed_postings = bucketed.select(
        "doc_id", "n_shingles", "size_class", F.explode("tokens").alias("token")
    )
    memberships = bucketed_postings.join(
        _first_doc_per_shared_key(bucketed_postings, "token", "size_class"),
        ["token", "size_class"],
    )
    memberships = store(memberships.select("holder", "doc_id", "n_shingles").distinct())

    # Near duplicates share shingles, so one step of min-id propagation merges them into a single group.
    group_keys = store(
        memberships.groupBy("doc_id").agg(F.min("holder")).toDF("holder", "home")
    )
    return store(
        memberships.join(group_keys, "holder")
        .select("home", "doc_id", "n_shingles")
        .distinct()
    )


def _first_doc_per_shared_key(postings: DataFrame, *keys: str) -> DataFrame:
    """Return the keys shared by multiple documents, each with its smallest ``doc_id`` as ``holder``."""
    id_ranges = postings.groupBy(*keys).agg(
        F.min("doc_id").alias("holder"), F.max("doc_id").alias("last")
    )
    return store(id_ranges.filter("holder < last").drop("last"))


def _count_blocks(condition: Column, block_documents: int) -> Column:
    """Count the blocks needed for the documents in a group that satisfy ``condition``."""
    weight = F.when(
        condition, F.ceil(F.col("n_shingles") / _SHINGLES_PER_DOCUMENT)
    ).otherwise(0)
    return F.ceil(F.sum(weight) / block_documents)


def _build_block_pairs(labelled: DataFrame, block_documents: int) -> DataFrame:
    """Split candidate groups into new blocks and pair each ``block`` with every ``other`` it may link to.

    A group's largest component gets dedicated blocks, which need not be compared with each other.
    Within each group, block pairs get consecutive ``pair`` ids starting at 0.
    """
    component_sizes = labelled.groupBy("home", "label").count()
    largest_components = store(
        component_sizes.groupBy("home").agg(
            F.max(F.struct("count", "label"))["label"].alias("largest")
        )
    )
    flagged = labelled.join(largest_components, "home").withColumn(
        "inside", F.col("label") == F.col("largest")
    )
    in_largest = F.col("inside")
    doc_hash = F.xxhash64("doc_id")
    block_counts = _count_blocks(in_largest, block_documents).alias(
        "inner"
    ), _count_blocks(~in_largest, block_documents).alias("outer")
    unresolved_groups = store(
        flagged.groupBy("home").agg(*block_counts).filter("outer > 0")
    )
    block_id = F.when(in_largest, F.col("outer") + F.pmod(doc_hash, "inner")).otherwise(
        F.pmod(doc_hash, "outer")
    )
    other_blocks = F.explode(
        F.expr("sequence(0, outer - 1 + if(inside, 0, inner))")
    ).alias("other")
    assignments = (
        store(flagged)
        .join(unresolved_groups, "home")
        .select("*", block_id.alias("block"), other_blocks)
    )
    low = F.least("block", "other")
    high = F.greatest("block", "other")
    pair_id = (
        low * (F.col("outer") + F.col("inner")) - F.floor(low * (low + 1) / 2) + high
    )
    return assignments.select(
        "home", "doc_id", "label", "block", "other", pair_id.alias("pair")
    )


def _link_block_pairs(texts: DataFrame, link: Callable, dealt: DataFrame) -> DataFrame:
    """Find links between labels by comparing the signature trees of each block pair assigned in ``dealt``.

    Each group's pairs are distributed round-robin across partitions, since hash partitioning would cause skew.
    """
    side_flags = {"alone": F.expr("block = other"), "right": F.expr("block > other")}
    block_texts = (
        dealt.withColumns(side_flags)
        .join(texts, "doc_id")
        .select("home", "pair", *side_flags, "label", "text")
    )
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    partition_id = F.pmod(F.hash("home") + F.col("pair"), F.lit(n_partitions)).cast(
        "int"
    )
    return (
        block_texts.repartitionById(n_partitions, partition_id)
        .sortWithinPartitions("home", "pair")
        .mapInArrow(link, "a long, b long")
    )


def _with_labels(df: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    return df.join(labels.toDF("doc_id", label_col), "doc_id", "left").withColumn(
        label_col, F.coalesce(label_col, "doc_id")
    )


def _hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle fingerprints and the shingle count of each text.

    The top six bits encode length so that longer shingles, which tend to be rarer, sort first.
    """
    words = split_words(pc.ascii_lower(texts))
    padded_counts = np.where(words.counts > 0, np.maximum(words.counts, size), 0)
    rows, positions = expand_group_indices(padded_counts)
    hashes = np.zeros(len(rows), np.uint64)
    lengths = np.zeros(len(rows), np.int64)
    is_word = positions < words.counts[rows]
    hashes[is_word], lengths[is_word] = words.hashes(), words.ends - words.starts
    starts = np.flatnonzero(positions + size <= padded_counts[rows])
    offsets = counts_to_offsets(lengths)
    length_rank = 63 - np.minimum(offsets[starts + size] - offsets[starts], 63).view(
        np.uint64
    )
    return length_rank << 58 | sliding_reduce(hashes, size, chain)[
        starts
    ] >> 6, np.maximum(padded_counts - size + 1, 0)


def _build_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the output of ``_hash_shingles``, sorted and deduplicated within each text."""
    tokens, counts = _hash_shingles(texts, size)
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    distinct_indices, _ = find_runs(np.repeat(np.arange(len(counts)), counts), tokens)
    return tokens[distinct_indices], np.diff(np.searchsorted(distinct_indices, offsets))


def _count_shingles(
    batches: Iterable[pa.RecordBatch], size: int, cells: int
) -> np.ndarray:
    counts = np.zeros(cells, np.int64)
    for chunk in iter_text_chunks(batches):
        np.add.at(
            counts, (_hash_shingles(chunk["text"], size)[0] % cells).view(np.int64), 1
        )
    return counts


def _compute_set_signatures(
    batches: Iterable[pa.RecordBatch],
    size: int,
    threshold: Fraction,
    commonness: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size, digest and ``prefix`` of rarest shingles, of which a similar set shares at least ``needed``.

    A similar set is missing at most ``n - smallest_partner`` of the n shingles, so the first k shared shingles
    are among the first ``n - smallest_partner + k``. Using k > 1 prunes most false-positive candidates.
    """

    def get_min_match_size(set_sizes: np.ndarray) -> np.ndarray:
        return -(-set_sizes * threshold.numerator // threshold.denominator)

    def get_prefix_overlap(set_sizes: np.ndarray) -> np.ndarray:
        return np.minimum(
            1 + (set_sizes - get_min_match_size(set_sizes)) // 4,
            get_min_match_size(set_sizes),
        )

    for chunk in iter_text_chunks(batches):
        tokens, set_sizes = _build_shingle_sets(chunk["text"], size)
        rows, positions = expand_group_indices(set_sizes)
        rarest_first = np.argsort(
            rows * 256 + commonness[(tokens % len(commonness)).view(np.int64)],
            kind="stable",
        )
        prefix_lengths = (
            set_sizes - get_min_match_size(set_sizes) + get_prefix_overlap(set_sizes)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": set_sizes,
                "digest": [
                    xxhash.xxh3_128_digest(tokens[start:end])
                    for start, end in pairwise(counts_to_offsets(set_sizes))
                ],
                "smallest_partner": get_min_match_size(set_sizes),
                "needed": get_prefix_overlap(get_min_match_size(set_sizes)),
                "prefix": list_array(
                    prefix_lengths,
                    tokens[rarest_first[positions < prefix_lengths[rows]]].view(
                        np.int64
                    ),
                ),
            }
        )


def _link_blocks(
    batches: Iterable[pa.RecordBatch], size: int, find: Callable
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for chunk in iter_text_chunks(batches):
            tokens, set_sizes = _build_shingle_sets(chunk["text"], size)
            token_sets = map(
                TokenSet,
                chunk["label"].to_pylist(),
                np.split(tokens, np.cumsum(set_sizes)[:-1]),
            )
            yield from zip(
                *(
                    chunk[name].to_pylist()
                    for name in ("home", "pair", "alone", "right")
                ),
                token_sets,
            )

    def iter_links() -> Iterator[tuple[int, int]]:
        for (_, _, is_self_join), group in groupby(iter_rows(), lambda row: row[:3]):
            left, right = [], []
            for *_, is_right, token_set in group:
                if len(token_set.tokens):
                    (right if is_right else left).append(token_set)
            if left and (right or is_self_join):
                yield from find(left, right)

    return (
        pa.record_batch(list(zip(*link_batch)), ["a", "b"])
        for link_batch in batched(iter_links(), _LINKS_PER_BATCH)
    )
