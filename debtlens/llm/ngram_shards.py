"""Executor-side counting and scoring for the shards of an n-gram model.

An n-gram is a column of word codes in reverse order, starting with the predicted word. N-grams are sharded
by their last two words, which colocates them with the lower-order n-grams they back off to.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from debtlens.llm.blocks import iter_block_rows, rebatch_tables, table_of, encode_blocks
from debtlens.llm.lookup import KeyIndex
from debtlens.llm.words import (
    counts_to_offsets,
    chain,
    find_runs,
    split_words,
    iter_text_chunks,
)

# Word code for the start-of-text and end-of-text markers.
MARK = 0

# Block kinds, in the order a scoring task reads them.
GRAMS, WORDS, CONTEXTS, TOKENS = range(4)

# Per-context statistics: the sum of its n-grams' adjusted counts, and how many of those counts are 1, 2 and 3+.
TALLIES = ("total", "once", "twice", "more")

# Many small buckets keep shards balanced. Use two per shard, and at least this many in total.
_MIN_PARTS = 128

_SEED = np.array([0x243F6A8885A308D3], np.uint64)


class ShardLayout:
    """Word encoding and partitioning scheme that assigns n-grams to ``n_shards`` shards.

    Words in ``frequent_hashes`` are encoded by 1-based rank, which compresses well; all others use their hash.
    N-grams with the same preceding word share a shard, unless that word's relative frequency exceeds one bucket.
    Such a hot key (a "split word") is salted with the next word. ``frequencies`` is indexed by word code.
    """

    def __init__(
        self,
        order: int,
        n_shards: int,
        frequent_hashes: np.ndarray,
        frequencies: np.ndarray,
    ) -> None:
        self.order = order
        self.n_shards = n_shards
        self.n_codes = len(frequencies)
        self.width = max(order, 2)
        n_buckets = np.ceil(frequencies * max(2 * n_shards, _MIN_PARTS))
        self.n_split = 1 + int(np.count_nonzero(n_buckets[1:] > 1))
        self._parts = n_buckets[: self.n_split].clip(1, n_shards).astype(np.uint64)
        self._frequent = KeyIndex(frequent_hashes)

    def grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each word and end marker, the index of its text and the n-gram ending at that token."""
        words = split_words(texts)
        hashes = words.hashes()
        ranks = self._frequent.find(hashes) + 1
        has_words = words.counts > 0
        n_tokens = words.counts + has_words
        grams = np.empty((self.width, n_tokens.sum()), np.uint64)
        grams[0] = np.insert(
            np.where(ranks > 0, ranks.astype(np.uint64), hashes),
            words.bounds[1:][has_words],
            MARK,
        )
        for lag in range(1, self.width):
            grams[lag, 1:] = grams[lag - 1, :-1]
            grams[lag, counts_to_offsets(n_tokens)[:-1][has_words]] = MARK
        return np.repeat(np.arange(len(n_tokens)), n_tokens), grams

    def shards(self, grams: np.ndarray) -> np.ndarray:
        shards = _keys(grams[1:2]) >> 1
        split_indices = np.flatnonzero(grams[1] < self.n_split)
        shards[split_indices] += (
            _keys(grams[:1, split_indices]) % self._parts[grams[1, split_indices]]
        )
        return (shards % self.n_shards).view(np.int64)


@dataclass(frozen=True)
class SmoothingParams:
    """Global smoothing parameters needed by every shard.

    ``discounts`` has one row per n-gram order, with entries for adjusted counts of 0, 1, 2 and 3+.
    ``common_backoffs`` holds the log back-off weights of split-word and start-of-text contexts.
    """

    discounts: np.ndarray
    word_total: int
    unknown_probability: float
    common_contexts: np.ndarray
    common_backoffs: np.ndarray


class _NgramLevel(NamedTuple):
    """Distinct n-grams of one order, and how many of them extend each n-gram of the next lower order."""

    grams: np.ndarray
    adjusted: np.ndarray
    extensions: np.ndarray | None


class _Lookup:
    """Vectorized key-value lookup that returns zero for missing keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self._index = KeyIndex(keys)
        self._values = np.append(values, 0)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._index.find(keys)]


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per word hash, counting ``MARK`` once for each text that contains words."""
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"])
        markers = np.full(np.count_nonzero(words.counts), MARK, np.uint64)
        hashes, counts = np.unique(
            np.append(words.hashes(), markers), return_counts=True
        )
        yield pa.record_batch({"word": hashes.view(np.int64), "count": counts})


def deal_grams(
    batches: Iterable[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of n-grams with partial counts, keyed by shard."""
    for grams in rebatch_tables(
        layout.grams(chunk["text"])[1] for chunk in iter_text_chunks(batches)
    ):
        gram_counts = _aggregate_counts(np.vstack([grams, np.ones_like(grams[0])]))
        yield encode_blocks(layout.shards(gram_counts), gram_counts)


def merge_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge partial counts into one block per shard, holding its sorted distinct n-grams and their counts."""
    for shard, rows in groupby(iter_block_rows(batches), itemgetter("shard")):
        tables = rebatch_tables(map(table_of, rows))
        gram_counts = reduce(
            lambda acc, table: _aggregate_counts(np.hstack([acc, table])),
            tables,
            _aggregate_counts(next(tables)),
        )
        yield encode_blocks(np.full(gram_counts.shape[1], shard), gram_counts)


def count_rare_grams(batches: Iterable[pa.RecordBatch], order: int) -> np.ndarray:
    """Return the number of n-grams with each adjusted count from 1 to 4, for orders 2 and above."""
    count_freqs = np.zeros((order - 1, 4))
    for row in iter_block_rows(batches):
        for counts, level in zip(count_freqs, _build_levels(table_of(row), order)[1:]):
            counts += np.bincount(np.minimum(level.adjusted, 5), minlength=5)[1:5]
    return count_freqs.ravel()


def word_parts(
    batches: Iterable[pa.RecordBatch], order: int, head_size: int = 0
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's partial adjusted count for every word it needs, skipping codes below ``head_size``."""
    for row in iter_block_rows(batches):
        gram_counts = table_of(row)
        (predicted,), adjusted, _ = _build_levels(gram_counts, order)[0]
        words = np.append(predicted, np.setdiff1d(gram_counts[1], predicted))
        is_tail = words >= head_size
        yield _parts(
            row,
            word=words[is_tail],
            adjusted=np.pad(adjusted, (0, len(words) - len(adjusted)))[is_tail],
        )


def context_parts(
    batches: Iterable[pa.RecordBatch], order: int, n_split: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's partial ``TALLIES`` for contexts that end in a split word.

    The back-off weight of such a context is applied one token early, by the shard that stores it as an n-gram.
    That shard requests the totals by emitting an all-zero partial. ``common`` contexts have no such shard.
    """
    for row in iter_block_rows(batches):
        for length, level in enumerate(_build_levels(table_of(row), order)[1:], 1):
            is_split = level.grams[1] < n_split
            grams = level.grams[:, is_split]
            keys, context_indices, stats = _aggregate_contexts(
                grams, level.adjusted[is_split]
            )
            is_common = np.zeros(len(keys), bool)
            is_common[context_indices] = (length == 1) | (grams[1] == MARK)
            yield _parts(
                row,
                context=keys,
                length=length,
                common=is_common,
                **dict(zip(TALLIES, stats)),
            )
            if length + 1 < order:
                requested_keys = _keys(
                    level.grams[
                        :, (level.grams[0] < n_split) & (level.grams[0] != MARK)
                    ]
                )
                yield _parts(
                    row,
                    context=requested_keys,
                    length=length + 1,
                    common=0,
                    **dict.fromkeys(TALLIES, 0),
                )


def count_demand(batches: Iterable[pa.RecordBatch], layout: ShardLayout) -> np.ndarray:
    """Count the tokens that each shard has to score."""
    shard_load = np.zeros(layout.n_shards)
    for chunk in iter_text_chunks(batches):
        shard_load += np.bincount(
            layout.shards(layout.grams(chunk["text"])[1]), minlength=layout.n_shards
        )
    return shard_load


def deal_tokens(
    batches: Iterable[pa.RecordBatch], layout: ShardLayout, copies: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of document ids and n-grams, keyed by consecutively numbered shard replica.

    ``copies`` holds the replica count per shard. Shards with no replicas are skipped.
    """
    replica_offsets = counts_to_offsets(copies)

    def route_tokens(chunk: pa.RecordBatch) -> np.ndarray:
        text_indices, grams = layout.grams(chunk["text"])
        shards = layout.shards(grams)
        active = np.flatnonzero(copies[shards] > 0)
        shards = shards[active]
        replica_ids = replica_offsets[shards] + np.arange(len(active)) * copies[
            shards
        ] // max(len(active), 1)
        ids = np.stack(
            [chunk["doc_id"].fill_null(0), chunk["doc_id"].is_null().cast(pa.int64())]
        )
        return np.vstack(
            [
                replica_ids,
                ids.take(text_indices[active], axis=1),
                grams.take(active, axis=1).view(np.int64),
            ]
        ).view(np.uint64)

    for tokens in rebatch_tables(map(route_tokens, iter_text_chunks(batches))):
        yield encode_blocks(tokens[0], tokens[1:])


def score_tokens(
    batches: Iterable[pa.RecordBatch],
    n_split: int,
    smoothing: SmoothingParams,
    head: np.ndarray,
    n_groups: int,
) -> Iterator[pa.RecordBatch]:
    """Score blocks sorted by shard and kind, and hash-partition the partial sums by document into ``n_groups``.

    With many shards there is nearly one partial sum per token, so the sums are shuffled in blocks, like the tokens.
    """
    for sums in rebatch_tables(_partial_sums(batches, n_split, smoothing, head)):
        yield encode_blocks(_keys(sums[:1]) % n_groups, sums)


def merge_scores(
    batches: Iterable[pa.RecordBatch], n_groups: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate the partial sums from ``score_tokens`` by document and yield them as blocks."""
    for sums in _document_sums(batches):
        yield encode_blocks(_keys(sums[:1]) % n_groups, sums)


def score_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate like ``merge_scores``, but yield rows instead of blocks."""
    for sums in _document_sums(batches):
        ids, is_null, n_tokens = sums[:3].view(np.int64)
        ids = pa.array(ids, mask=is_null > 0)
        yield pa.record_batch(
            {
                "doc_id": ids,
                "n_tokens": n_tokens,
                "log_probability": sums[3].view(np.float64),
            }
        )


def _document_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch the blocks and aggregate the sums by document within each batch."""
    for sums in rebatch_tables(map(table_of, iter_block_rows(batches))):
        sums = sums.take(np.lexsort(sums[:2]), axis=1)
        starts, _ = find_runs(*sums[:2])
        weights = np.add.reduceat(sums[3].view(np.float64), starts)
        yield np.vstack(
            [
                sums[:2, starts],
                np.add.reduceat(sums[2], starts),
                weights.view(np.uint64),
            ]
        )


def _partial_sums(
    batches: Iterable[pa.RecordBatch],
    n_split: int,
    smoothing: SmoothingParams,
    head: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield tables of document id, null-id flag, token count and total weight, loading one shard at a time."""
    widths = {
        GRAMS: max(len(smoothing.discounts), 2) + 1,
        WORDS: 2,
        CONTEXTS: 1 + len(TALLIES),
    }
    for _, rows in groupby(iter_block_rows(batches), itemgetter("shard")):
        tables = {
            kind: np.empty((width, 0), np.uint64) for kind, width in widths.items()
        }
        for kind, blocks in groupby(rows, itemgetter("kind")):
            if kind != TOKENS:
                tables[kind] = np.hstack([table_of(block) for block in blocks])
                continue
            shard = _Shard(tables, n_split, smoothing, head)
            for tokens in map(table_of, blocks):
                starts, ends = find_runs(*tokens[:2])
                sums = np.add.reduceat(shard.weights(tokens[2:]), starts)
                yield np.vstack(
                    [
                        tokens[:2, starts],
                        (ends - starts).view(np.uint64),
                        sums.view(np.uint64),
                    ]
                )
            del shard


class _Shard:
    """Scorer that converts a shard's counts into per-token weights, which sum to a text's log-probability.

    An observed n-gram's weight is the log-probability gain for its last word, and a context's is its log back-off
    weight. A word's unigram log-probability is applied one token late, and the end marker's at the start of the text.
    """

    def __init__(
        self,
        tables: dict[int, np.ndarray],
        n_split: int,
        smoothing: SmoothingParams,
        head: np.ndarray,
    ) -> None:
        self._smoothing, self._head = smoothing, head
        self._tail = _Lookup(tables[WORDS][0], tables[WORDS][1].view(np.int64))
        shared_index = KeyIndex(tables[CONTEXTS][0])
        shared_stats = tables[CONTEXTS][1:]
        unigrams, *levels = _build_levels(tables[GRAMS], len(smoothing.discounts))
        probability = self._word_probabilities(unigrams.grams[0])
        self._lookups = []
        for length, (grams, adjusted, extensions) in enumerate(levels, 1):
            discounts = smoothing.discounts[length]
            contexts, context_indices, stats = _aggregate_contexts(grams, adjusted)
            is_split = np.zeros(len(contexts), bool)
            is_split[context_indices] = grams[1] < n_split
            stats[:, is_split] = shared_stats[:, shared_index.find(contexts[is_split])]
            backoff = compute_backoff_weights(stats, discounts)
            discounted = (adjusted - discounts[np.minimum(adjusted, 3)]) / stats[
                0, context_indices
            ]
            backoff_prob = backoff[context_indices] * np.repeat(probability, extensions)
            probability = discounted + backoff_prob
            gains = np.log1p(discounted / backoff_prob)
            keys = _keys(grams)
            if length < len(levels):
                positions = shared_index.find(keys)
                next_backoff = compute_backoff_weights(
                    shared_stats[:, positions[positions >= 0]],
                    smoothing.discounts[length + 1],
                )
                gains[positions >= 0] += np.log(next_backoff)
            contexts = np.append(contexts[~is_split], smoothing.common_contexts)
            weights = np.append(np.log(backoff[~is_split]), smoothing.common_backoffs)
            self._lookups.append((_Lookup(keys, gains), _Lookup(contexts, weights)))

    def weights(self, grams: np.ndarray) -> np.ndarray:
        weights = np.log(self._word_probabilities(grams[1]))
        keys, contexts = _keys(grams[:1]), _SEED
        for words, (gains, log_backoffs) in zip(grams[1:], self._lookups):
            keys = chain(keys, words)
            contexts = chain(contexts, words)
            weights += gains(keys) + log_backoffs(contexts)
        return weights

    def _word_probabilities(self, words: np.ndarray) -> np.ndarray:
        adjusted = self._head[np.minimum(words, len(self._head) - 1).view(np.int64)]
        tail_indices = np.flatnonzero(words >= len(self._head))
        adjusted[tail_indices] = self._tail(words[tail_indices])
        discounted = (
            adjusted - self._smoothing.discounts[0][np.minimum(adjusted, 3)]
        ) / self._smoothing.word_total
        return discounted + self._smoothing.unknown_probability


def compute_backoff_weights(stats: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Return the probability mass that discounting reserves for the lower-order model in each context."""
    return (
        sum(discount * count for discount, count in zip(discounts[1:], stats[1:]))
        / stats[0]
    )


def _keys(grams: np.ndarray) -> np.ndarray:
    return reduce(chain, grams, _SEED)


def _ranks(words: np.ndarray) -> np.ndarray:
    """Map word codes to order-preserving integers below ``2 * len(words)``, so several fit in one sort key."""
    ranks = words.astype(np.int64)
    is_large = words >= len(words)
    ranks[is_large] = len(words) + np.unique(words[is_large], return_inverse=True)[1]
    return ranks


def _aggregate_counts(gram_counts: np.ndarray) -> np.ndarray:
    """Sort n-grams and sum the counts of duplicates. The counts are in ``gram_counts[-1]``."""
    keys, n_keys = 0, 1
    for words in gram_counts[:-1]:
        ranks = _ranks(words)
        n_ranks = int(ranks.max()) + 1
        if n_keys * n_ranks >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
            n_keys = len(words)
        keys = keys * n_ranks + ranks
        n_keys = n_keys * n_ranks
    gram_counts = gram_counts.take(np.argsort(keys), axis=1)
    starts, _ = find_runs(*gram_counts[:-1])
    return np.vstack(
        [
            gram_counts[:-1].take(starts, axis=1),
            np.add.reduceat(gram_counts[-1], starts),
        ]
    )


def _build_levels(gram_counts: np.ndarray, order: int) -> list[_NgramLevel]:
    """Build a shard's n-gram levels for orders 1 to ``order``. Unigram counts are partial, covering only this shard."""
    grams = gram_counts[:-1]
    counts = gram_counts[-1].view(np.int64)
    adjusted, levels = counts, []
    for length in range(len(grams) - 1, 0, -1):
        starts, ends = find_runs(*grams[:length])
        levels.insert(0, _NgramLevel(grams, adjusted, ends - starts))
        grams = grams[:length].take(starts, axis=1)
        counts = np.add.reduceat(counts, starts)
        # Lower orders use continuation counts, except at the start of a text, where there are no preceding words.
        is_text_start = (length > 1) & (grams[-1] == MARK)
        adjusted = np.where(is_text_start | (length == order), counts, ends - starts)
    return [_NgramLevel(grams, adjusted, None), *levels][:order]


def _aggregate_contexts(
    grams: np.ndarray, adjusted: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct context keys, each n-gram's index into them, and the ``TALLIES`` per context."""
    keys, context_indices = np.unique(_keys(grams[1:]), return_inverse=True)
    gram_stats = adjusted, adjusted == 1, adjusted == 2, adjusted > 2
    return (
        keys,
        context_indices,
        np.stack(
            [np.bincount(context_indices, values, len(keys)) for values in gram_stats]
        ),
    )


def _parts(row: dict, **columns) -> pa.RecordBatch:
    arrays = np.broadcast_arrays(row["shard"], *columns.values())
    return pa.record_batch(
        [array.astype(np.int64) for array in arrays], ["shard", *columns]
    )
