"""Bounded-size lookup structures for vectorized probing with arrays of 64-bit hashes."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Offsets of the 6-bit key slices that select which bits to set in a Bloom filter cell.
_BLOOM_HASH_SHIFTS = (0, 6, 12, 18, 24, 30)


class KeyIndex:
    """Index that maps each hash to its position in an array of distinct hashes."""

    def __init__(self, keys: np.ndarray) -> None:
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.uint64(2**64 - 1))
        self._places = np.append(order, -1).astype(np.int32)
        bits = len(keys).bit_length() + 1
        self._shift = 64 - bits
        self._first = np.searchsorted(
            self._keys, np.arange(2**bits, dtype=np.uint64) << self._shift
        ).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position in the indexed array, or -1 if it is missing."""
        positions = self._first[(keys >> self._shift).view(np.int64)].astype(np.int64)
        pending = np.flatnonzero(self._keys[positions] < keys)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._keys[positions[pending]] < keys[pending]]
        return np.where(self._keys[positions] == keys, self._places[positions], -1)


class BloomFilter:
    """Blocked Bloom filter of at most ``max_bytes``, built by Spark from a single-column DataFrame of hashes.

    There are no false negatives. Exceeding its capacity only raises the false positive rate.
    """

    def __init__(self, keys: DataFrame, max_bytes: int = 1 << 23) -> None:
        bits, cells_df = _build_bloom_cells(keys, max_bytes)
        self._shift, cells = 64 - bits, cells_df.toArrow()
        self._cells = np.zeros(2**bits, np.uint64)
        self._cells[cells["cell"].to_numpy()] = (
            cells["flags"].to_numpy().view(np.uint64)
        )

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the positions of the keys that may be in the filter."""
        cells = self._cells[(keys >> self._shift).view(np.int64)]
        positions = np.arange(len(keys))
        for shift in _BLOOM_HASH_SHIFTS:
            matches = np.flatnonzero((cells >> (keys >> shift & 63) & 1).astype(bool))
            positions = positions[matches]
            keys = keys[matches]
            cells = cells[matches]
        return positions


def bloom_candidates(
    rows: DataFrame, key: Column, keys: DataFrame, max_bytes: int = 1 << 23
) -> DataFrame:
    """Return the rows whose ``key`` passes a ``BloomFilter`` of ``keys``.

    The filter is applied as a broadcast semi join, so no rows are serialized to Python.
    """
    bits, cells = _build_bloom_cells(keys, max_bytes)
    mask = _bit_mask(key)
    join_condition = (_cell_index(key, bits) == F.col("_cell")) & (
        mask.bitwiseAND(F.col("_flags")) == mask
    )
    return rows.join(
        F.broadcast(cells.toDF("_cell", "_flags")), join_condition, "left_semi"
    )


def _build_bloom_cells(keys: DataFrame, max_bytes: int) -> tuple[int, DataFrame]:
    """Return the number of key bits used as the cell index, and the ``flags`` bitmask of each non-empty ``cell``."""
    bits = max(1, min(keys.count().bit_length() + 3, (max_bytes // 8).bit_length() - 1))
    key = F.col("key")
    return bits, keys.toDF("key").groupBy(_cell_index(key, bits).alias("cell")).agg(
        F.bit_or(_bit_mask(key)).alias("flags")
    )


def _cell_index(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits)


def _bit_mask(key: Column) -> Column:
    bit_positions = (
        F.shiftright(key, shift).bitwiseAND(63).cast("int")
        for shift in _BLOOM_HASH_SHIFTS
    )
    return reduce(
        _bitwise_or,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        ),
    )


def _bitwise_or(left: Column, right: Column) -> Column:
    return left.bitwiseOR(right)


def find_count_cutoff(rows: DataFrame, max_rows: int) -> int:
    """Return the smallest cutoff such that at most ``max_rows`` rows have a ``count`` above it."""
    histogram = (
        rows.groupBy("count").agg(F.count("*").alias("rows")).orderBy(F.desc("count"))
    )
    # Safe to collect: n tokens produce fewer than sqrt(2 n) distinct counts.
    for count, n_rows in histogram.limit(max_rows + 1).collect():
        max_rows -= n_rows
        if max_rows < 0:
            return count
    return 0
