"""Exact substring deduplication against earlier documents, using suffix automata over reference shards.

Matching every document against every shard would take quadratic time, so text is routed to shards by
anchor. A window's anchor is its minimizer: the smallest hash among its shorter word n-grams, which is
the same for equal windows. The first document containing an anchor owns it. Its text around the anchors
it owns forms a reference shard, and later documents match their text around those anchors against it.

An unmatched window may still duplicate one in a third document. Such windows are reprocessed, with the
hash of the full window as their anchor, until none remain. Hashes are only used for routing; every
removal is decided by matching statistics on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched, count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from debtlens.llm.columns import select_texts
from debtlens.llm.gather import store
from debtlens.llm.suffix_automaton import (
    Automaton,
    build_automaton,
    matching_statistics,
)
from debtlens.llm.words import (
    chain,
    expand_group_indices,
    splitmix64,
    find_runs,
    sliding_reduce,
    split_words,
    iter_text_chunks,
)

# The most heavily used reference shards are broadcast if they are small: at most 1 MiB of text in total.
BROADCAST_SHARDS = 64
_BROADCAST_SHARD_BYTES = 1 << 14

# Longer references are split into several automata and matched one at a time to bound task memory.
_AUTOMATON_WORDS = 1 << 16

_ROWS_PER_BATCH = 256

# Location of a document segment. The hash of the full text distinguishes rows that share an id.
_PLACE = pa.struct(
    {"doc_id": pa.int64(), "text_hash": pa.int64(), "offset": pa.int64()}
)
_PASSAGES = pa.schema(
    {
        "owner": _PLACE,
        "copy": pa.int64(),
        "place": _PLACE,
        "text": pa.binary(),
        "found": pa.int64(),
    }
)
_ANCHORS = pa.schema(
    {"anchor": pa.int64(), "place": _PLACE, "first": pa.int64(), "end": pa.int64()}
)
_RESULT = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


class _Passage(NamedTuple):
    """Text routed to replica ``copy`` of an ``owner``'s shard. ``place`` is None for the reference text itself.

    ``found`` is None before matching. Afterwards it is the passage's word count if the reference
    contains all of its windows, and 0 if it contains none.
    """

    owner: dict
    copy: int
    place: dict | None
    text: bytes | None
    found: int | None = None


def remove_repeated_passages(
    docs_df: DataFrame,
    min_words: int = 50,
    broadcast_shards: int = BROADCAST_SHARDS,
    words_per_copy: int = 1 << 16,
) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs in a document with a smaller id.

    Returns, for each row, ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the maximal
    ``removed_spans`` as word positions, end exclusive. Words are compared without normalization and removed
    with their trailing whitespace. Windows are matched on the input text, not the deduplicated text.

    Up to ``broadcast_shards`` automata are broadcast, so text is matched against them without a shuffle. The
    other shards are built in tasks, with one replica per ``words_per_copy`` words routed to them.

    Null text is returned as an empty string, and long texts are never truncated. Rows that share an id are
    not deduplicated against each other, and rows with a null id are excluded from matching entirely.
    """
    if min_words < 1:
        raise ValueError("A window has at least one word.")
    texts_df = select_texts(docs_df).withColumn("text_hash", F.xxhash64("text"))
    place = F.struct("doc_id", "text_hash", F.lit(0).cast("long").alias("offset"))
    segments_df = texts_df.dropna(subset="doc_id").select(
        place.alias("place"), F.col("text").cast("binary")
    )
    duplicate_dfs = []
    for iteration in count():
        anchor_words = min_words if iteration else (min_words + 1) // 2
        assignments_df = _assign_window_owners(
            segments_df, min_words, anchor_words, seed=iteration
        )
        results_df = store(
            _match_against_owners(
                segments_df, assignments_df, min_words, broadcast_shards, words_per_copy
            )
        )
        duplicate_dfs.append(
            results_df.where("found > 0 AND place.doc_id > owner_id").select(
                "place.*", "found"
            )
        )
        segments_df = results_df.where("found = 0").select("place", "text")
        if segments_df.isEmpty():
            break

    span = F.array("offset", F.col("offset") + F.col("found"))
    duplicates_df = reduce(lambda left, right: left.union(right), duplicate_dfs)
    spans_df = duplicates_df.groupBy("doc_id", "text_hash").agg(
        F.collect_set(span).alias("spans")
    )
    return texts_df.join(spans_df, ["doc_id", "text_hash"], "left").mapInArrow(
        _remove_spans, from_arrow_schema(_RESULT)
    )


def _assign_window_owners(
    segments_df: DataFrame, min_words: int, anchor_words: int, seed: int
) -> DataFrame:
    """Return, per segment and owner, the ``ranges`` of windows whose anchors occur in multiple documents."""
    extract_anchors = partial(
        _extract_anchors, min_words=min_words, anchor_words=anchor_words, seed=seed
    )
    anchors_df = segments_df.mapInArrow(extract_anchors, from_arrow_schema(_ANCHORS))
    id_bounds_df = anchors_df.groupBy("anchor").agg(
        F.min("place.doc_id").alias("first"), F.max("place.doc_id").alias("last")
    )
    shared_anchors_df = store(id_bounds_df.where("first < last").select("anchor"))
    anchors_df = store(anchors_df.join(shared_anchors_df, "anchor"))
    owners_df = store(anchors_df.groupBy("anchor").agg(F.min("place").alias("owner")))
    ranges = F.collect_set(F.array("first", "end"))
    n_windows = F.sum(F.col("end") - F.col("first"))
    grouped = anchors_df.join(owners_df, "anchor").groupBy("place", "owner")
    return store(grouped.agg(ranges.alias("ranges"), n_windows.alias("windows")))


def _match_against_owners(
    segments_df: DataFrame,
    assignments_df: DataFrame,
    min_words: int,
    broadcast_shards: int,
    words_per_copy: int,
) -> DataFrame:
    """Match candidate passages against their assigned owners' automata."""
    n_words = F.col("windows") + (min_words - 1)
    load_df = (
        assignments_df.where("place != owner")
        .groupBy("owner")
        .agg(F.sum(n_words).alias("wanted"))
    )
    replicas_df = store(
        load_df.withColumn("copies", F.ceil(F.col("wanted") / words_per_copy))
    )
    hot_owners_df = (
        replicas_df.orderBy(F.desc("wanted"), "owner")
        .limit(broadcast_shards)
        .select("owner")
        .toDF("place")
    )
    small_segments_df = segments_df.where(
        F.octet_length("text") <= _BROADCAST_SHARD_BYTES
    )
    references = (
        small_segments_df.join(F.broadcast(hot_owners_df), "place").distinct().collect()
    )
    automata = {
        tuple(place): build_automaton(bytes(text).split()) for place, text in references
    }

    assignment = F.struct(
        "owner", "copies", F.pmod(F.xxhash64("place"), "copies").alias("copy"), "ranges"
    )
    routes_df = (
        assignments_df.join(replicas_df, "owner")
        .groupBy("place")
        .agg(F.collect_list(assignment).alias("claims"))
    )
    route = partial(
        _route_passages,
        min_words=min_words,
        automata=segments_df.sparkSession.sparkContext.broadcast(automata),
    )
    schema = from_arrow_schema(_PASSAGES)
    routed_df = segments_df.join(routes_df, "place").mapInArrow(route, schema)
    partitioned_df = routed_df.repartition("owner", "copy").sortWithinPartitions(
        "owner.doc_id", "owner", "copy"
    )
    results_df = partitioned_df.mapInArrow(
        partial(_match_shards, min_words=min_words), schema
    )
    return results_df.select(
        F.col("owner.doc_id").alias("owner_id"), "place", "text", "found"
    )


def _extract_anchors(
    batches: Iterable[pa.RecordBatch], min_words: int, anchor_words: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows with the same anchor."""
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"])
        ngram_hashes = sliding_reduce(
            splitmix64(words.hashes() + np.uint64(seed)), anchor_words, chain
        )
        rows, window_offsets = expand_group_indices(
            np.maximum(words.counts - min_words + 1, 0)
        )
        anchors = sliding_reduce(
            ngram_hashes, min_words - anchor_words + 1, np.minimum
        )[words.bounds[rows] + window_offsets]
        starts, ends = find_runs(rows, anchors)
        places = chunk["place"].take(rows[starts]).cast(_PLACE)
        run_offsets = window_offsets[starts]
        yield pa.record_batch(
            [
                anchors[starts].view(np.int64),
                places,
                run_offsets,
                run_offsets + ends - starts,
            ],
            _ANCHORS,
        )


def _route_passages(
    batches: Iterable[pa.RecordBatch], min_words: int, automata: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Extract reference and candidate passages, matching map-side when the owner's automaton is broadcast."""

    def route_segment(
        place: dict, text: bytes, claims: list[dict]
    ) -> Iterator[_Passage]:
        words = text.split()
        for claim in claims:
            owner, automaton = claim["owner"], automata.value.get(
                tuple(claim["owner"].values())
            )
            excerpts = {
                start: b" ".join(words[start : end + min_words - 1])
                for start, end in _merge_ranges(claim["ranges"])
            }
            if owner != place:
                # Passages matched map-side need not be co-located with their owner, so distribute them by document id.
                salt = place["doc_id"] if automaton else claim["copy"]
                candidates = [
                    _Passage(owner, salt, _shift_offset(place, start), excerpt)
                    for start, excerpt in excerpts.items()
                ]
                yield from (
                    _match_passages(candidates, [automaton], min_words)
                    if automaton
                    else candidates
                )
            elif not automaton:
                reference = b"\n".join(excerpts.values())
                yield from (
                    _Passage(owner, replica, None, reference)
                    for replica in range(claim["copies"])
                )

    return _to_record_batches(
        passage for row in _iter_rows(batches) for passage in route_segment(**row)
    )


def _match_shards(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    def match_shard(shard: Sequence[_Passage]) -> Iterator[_Passage]:
        reference = next(
            (passage.text for passage in shard if passage.place is None), None
        )
        if reference is None:
            return iter(shard)
        # None is a sentinel that equals no word, so a match cannot span two parts of the reference.
        words = [
            word for part in reference.split(b"\n") for word in (*part.split(), None)
        ]
        starts = range(0, len(words), _AUTOMATON_WORDS)
        automata = (
            build_automaton(words[start : start + _AUTOMATON_WORDS + min_words - 1])
            for start in starts
        )
        return _match_passages(
            [passage for passage in shard if passage.place], automata, min_words
        )

    shards = groupby(
        (_Passage(**row) for row in _iter_rows(batches)),
        lambda passage: (passage.owner, passage.copy),
    )
    return _to_record_batches(
        passage for _, shard in shards for passage in match_shard(list(shard))
    )


def _match_passages(
    passages: Sequence[_Passage], automata: Iterable[Automaton], min_words: int
) -> Iterator[_Passage]:
    """Split passages into maximal runs of windows that match any automaton, and the unmatched runs between them."""
    word_lists = [passage.text.split(b" ") for passage in passages]
    match_masks = [np.zeros(len(words) - min_words + 1, bool) for words in word_lists]
    for automaton in automata:
        for words, is_matched in zip(word_lists, match_masks):
            is_matched |= (
                np.array(matching_statistics(automaton, words)[min_words - 1 :])
                >= min_words
            )
    for passage, words, is_matched in zip(passages, word_lists, match_masks):
        for start, end in zip(*(bounds.tolist() for bounds in find_runs(is_matched))):
            run_words = words[start : end + min_words - 1]
            text, n_matched = (
                (None, len(run_words))
                if is_matched[start]
                else (b" ".join(run_words), 0)
            )
            yield _Passage(
                passage.owner,
                passage.copy,
                _shift_offset(passage.place, start),
                text,
                n_matched,
            )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"])
        spans = [_merge_ranges(ranges or []) for ranges in chunk["spans"].to_pylist()]
        deduped_texts = []
        for row, row_spans in enumerate(spans):
            starts = np.append(
                words.starts[words.bounds[row] : words.bounds[row + 1]],
                words.offsets[row + 1],
            )
            retained_bounds = [
                words.offsets[row],
                *(starts[word_idx] for span in row_spans for word_idx in span),
                starts[-1],
            ]
            deduped_texts.append(
                b"".join(
                    words.data[start:end] for start, end in batched(retained_bounds, 2)
                )
            )
        n_removed = [
            sum(end - start for start, end in row_spans) for row_spans in spans
        ]
        yield pa.record_batch(
            [chunk["doc_id"], deduped_texts, words.counts, n_removed, spans], _RESULT
        )


def _merge_ranges(ranges: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Sort half-open ranges and merge those that are adjacent or overlapping."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _shift_offset(place: dict, words: int) -> dict:
    return place | {"offset": place["offset"] + words}


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for chunk in iter_text_chunks(batches) for row in chunk.to_pylist())


def _to_record_batches(passages: Iterable[_Passage]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(zip(*rows)), _PASSAGES)
        for rows in batched(passages, _ROWS_PER_BATCH)
    )
