"""Detect benchmark contamination in training text using spaced seeds, which tolerate word substitutions.

A seed hashes the tokens at a mask's 1 positions and ignores those at its 0 positions. Matching seeds align
a document with a benchmark item, and each candidate alignment is then verified token by token.
Tokens are lowercased runs of letters and digits, compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtlens.llm.columns import let, empty_if_null, select_texts, exclude_doc_ids
from debtlens.llm.gather import store, materialize_with_cleanup
from debtlens.llm.lookup import BloomFilter
from debtlens.llm.words import (
    list_array,
    expand_group_indices,
    splitmix64,
    find_runs,
    split_words,
    iter_text_chunks,
)

_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Latin-1 symbols, general punctuation and spaces, and CJK punctuation.
_UNICODE_SEPARATOR_PATTERN = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

# Seeds are grouped into excerpts of this many tokens, plus context on both sides for verification.
_EXCERPT_TOKENS = 32

_EXCERPT_SCHEMA = "id long, offset long, tokens array<long>, seeds array<struct<seed: long, at: long>>, size long"


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria: at least ``min_matches`` of ``window`` aligned tokens must match.

    Items shorter than ``min_matches`` must match in full, and those under ``min_item_tokens`` are skipped as too
    common. The default masks have no false negatives: if four of 17 tokens differ, some mask avoids all four.
    """

    masks: tuple[str, ...] = ("1101111", "1110100011", "10110001011", "1110001000011")
    window: int = 17
    min_matches: int = 13
    min_item_tokens: int = 8


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per alignment where a document overlaps a benchmark item (``item_id``, ``text``).

    The output has ``doc_id``, ``item_id``, and the overlap's token offsets in the document (``start``,
    exclusive ``end``) and in the item (``item_start``). A Bloom filter of benchmark seeds prunes clean
    text before the join; the benchmark itself is not broadcast and may be of any size. Texts are never
    truncated. Null and empty texts never match, and duplicate input rows add no output rows.
    """
    items = benchmark.select(
        F.col("item_id").cast("long").alias("id"), empty_if_null("text")
    )
    item_excerpts = _materialize_excerpts(items, rule, known=None)
    doc_excerpts = _materialize_excerpts(
        select_texts(docs),
        rule,
        known=BloomFilter(item_excerpts.select(F.explode("seeds.seed"))),
    )

    # Join on seeds without the token arrays, then deduplicate so each excerpt alignment is verified once.
    excerpts_by_side = {"doc": doc_excerpts, "item": item_excerpts}
    doc_seeds, item_seeds = (
        excerpts.select("excerpt", F.inline("seeds")).toDF(
            f"{side}_excerpt", "seed", f"{side}_at"
        )
        for side, excerpts in excerpts_by_side.items()
    )
    seed_matches = doc_seeds.join(item_seeds, "seed")
    alignments = store(
        seed_matches.selectExpr(
            "doc_excerpt", "item_excerpt", "int(doc_at - item_at) AS lag"
        ).distinct()
    )
    for side, excerpts in excerpts_by_side.items():
        excerpt_details = excerpts.select(
            "excerpt", F.struct("id", "offset", "tokens", "size")
        )
        alignments = alignments.join(
            excerpt_details.toDF(f"{side}_excerpt", side), f"{side}_excerpt"
        )
    verified_spans = alignments.select(
        F.col("doc.id").alias("doc_id"),
        F.col("item.id").alias("item_id"),
        F.expr("doc.offset - item.offset + lag").alias("shift"),
        F.inline(_find_matching_spans(rule)),
    )
    span_bounds = F.min("start").alias("start"), F.max("end").alias("end")
    overlaps = verified_spans.groupBy("doc_id", "item_id", "shift").agg(*span_bounds)
    return overlaps.select(
        "doc_id",
        "item_id",
        "start",
        "end",
        (F.col("start") - F.col("shift")).alias("item_start"),
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and the overlapping ``item_ids`` in ascending order.

    Rows with the same id, including null, get the same result. An empty benchmark flags nothing.
    """
    overlaps_by_doc = find_overlaps(docs, benchmark, rule).groupBy(
        F.col("doc_id").alias("id")
    )
    matched_items = overlaps_by_doc.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    joined = (
        select_texts(docs)
        .select("doc_id")
        .join(matched_items, F.col("doc_id").eqNullSafe(F.col("id")), "left")
    )
    item_ids = F.coalesce("item_ids", F.array()).alias("item_ids")
    return joined.select(
        "doc_id", F.col("item_ids").isNotNull().alias("contaminated"), item_ids
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop all rows of each ``doc_id`` that overlaps the benchmark."""
    contaminated_ids = materialize_with_cleanup(
        docs.sparkSession,
        lambda: find_overlaps(docs, benchmark, rule).select("doc_id").distinct(),
    )
    return exclude_doc_ids(docs, contaminated_ids)


def _materialize_excerpts(
    texts: DataFrame, rule: OverlapRule, known: BloomFilter | None
) -> DataFrame:
    excerpts = texts.toDF("id", "text").mapInArrow(
        partial(_extract_excerpts, rule=rule, known=known), _EXCERPT_SCHEMA
    )
    return store(excerpts.withColumn("excerpt", F.monotonically_increasing_id()))


def _extract_excerpts(
    batches: Iterable[pa.RecordBatch], rule: OverlapRule, known: BloomFilter | None
) -> Iterator[pa.RecordBatch]:
    """Yield each text's seeds with their surrounding tokens, pruned by the ``known`` Bloom filter if given."""
    for chunk in iter_text_chunks(batches):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(chunk["text"]), _UNICODE_SEPARATOR_PATTERN, " "
        )
        words = split_words(normalized, _ASCII_SEPARATORS)
        tokens = words.hashes()
        token_counts = words.counts
        candidates = []
        for mask in rule.masks:
            seeds = _compute_seeds(tokens, mask)
            seed_indices = known.passing(seeds) if known else np.arange(len(seeds))
            rows = np.searchsorted(words.bounds, seed_indices, "right") - 1
            is_valid = (seed_indices + len(mask) <= words.bounds[rows + 1]) & (
                token_counts[rows] >= rule.min_item_tokens
            )
            candidates.append(
                np.stack(
                    [
                        rows,
                        seed_indices - words.bounds[rows],
                        seeds[seed_indices].view(np.int64),
                    ]
                )[:, is_valid]
            )
        candidates = np.concatenate(candidates, axis=1)
        rows, positions, seeds = candidates[:, np.lexsort(candidates[1::-1])]

        starts, ends = find_runs(rows, positions // _EXCERPT_TOKENS)
        rows = rows[starts]
        core_starts = positions[starts] // _EXCERPT_TOKENS * _EXCERPT_TOKENS
        offsets = np.maximum(core_starts - rule.window, 0)
        lengths = (
            np.minimum(core_starts + _EXCERPT_TOKENS + rule.window, token_counts[rows])
            - offsets
        )
        excerpt_indices, token_positions = expand_group_indices(lengths)
        excerpt_tokens = tokens[
            (words.bounds[rows] + offsets)[excerpt_indices] + token_positions
        ].view(np.int64)
        seed_structs = pa.StructArray.from_arrays(
            [seeds, positions - np.repeat(offsets, ends - starts)], ["seed", "at"]
        )
        columns = (
            chunk["id"].take(rows),
            offsets,
            list_array(lengths, excerpt_tokens),
            list_array(ends - starts, seed_structs),
        )
        yield pa.record_batch(
            [*columns, token_counts[rows]], ["id", "offset", "tokens", "seeds", "size"]
        )


def _compute_seeds(tokens: np.ndarray, mask: str) -> np.ndarray:
    """Compute the seed hash at every position where the mask fits. Different masks give different seeds."""
    seeds = np.full(max(len(tokens) - len(mask) + 1, 0), int(mask, 2), np.uint64)
    for offset, bit in enumerate(mask):
        if bit == "1":
            seeds *= np.uint64(0x9E3779B97F4A7C15)
            seeds += tokens[offset : offset + len(seeds)]
    return splitmix64(seeds)


def _find_matching_spans(rule: OverlapRule) -> Column:
    """Return the document spans where two aligned excerpts have enough matching tokens within one window."""
    required_matches = F.least(F.lit(rule.min_matches), F.col("item.size")).cast("int")

    def get_match_position(token: Column, index: Column) -> Column:
        return F.when(
            token == F.get("item.tokens", index - F.col("lag")),
            F.col("doc.offset") + index,
        )

    def find_spans(match_positions: Column) -> Column:
        def build_span(start: Column, index: Column) -> Column:
            return F.struct(
                start.alias("start"),
                (F.get(match_positions, index + required_matches - 1) + 1).alias("end"),
            )

        return F.filter(
            F.transform(match_positions, build_span),
            lambda span: span["end"] - span["start"] <= rule.window,
        )

    return let(
        F.array_compact(F.transform("doc.tokens", get_match_position)), find_spans
    )
