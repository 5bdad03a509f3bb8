"""Serialization of uint64 columns into one compressed block per shard, for token-level shuffles.

In this module, a table is a 2D array of shape ``(n_columns, n_rows)``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from debtlens.llm.words import find_runs

BLOCK_SCHEMA = "shard int, n_columns int, n_rows int, n_bytes long, block binary"

_BUFFER_ROWS = 1 << 19
_SHORT_BYTES = 3


def rebatch_tables(tables: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Rebatch rows into tables large enough to compress well and small enough to fit in task memory."""
    buffer, n_rows = [], 0
    for table in tables:
        buffer.append(table)
        n_rows += table.shape[1]
        if n_rows >= _BUFFER_ROWS:
            combined = np.hstack(buffer)
            buffer = []
            n_rows = 0
            yield combined
    if n_rows:
        yield np.hstack(buffer)


def encode_blocks(shard_ids: np.ndarray, table: np.ndarray) -> pa.RecordBatch:
    """Encode rows as one compressed block per shard, preserving row order within each shard."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max())), kind="stable"
    )
    starts, ends = find_runs(shard_ids[order])
    encoded = [
        _encode(table.take(order[start:end], axis=1).ravel())
        for start, end in zip(starts, ends)
    ]
    return pa.record_batch(
        {
            "shard": shard_ids[order[starts]].astype(np.int32),
            "n_columns": np.full(len(starts), len(table), np.int32),
            "n_rows": (ends - starts).astype(np.int32),
            "n_bytes": [len(data) for data in encoded],
            "block": [pa.compress(data, "zstd", asbytes=True) for data in encoded],
        }
    )


def rows_to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode batches of int64 columns as blocks, using the first column as the shard ID."""
    for table in rebatch_tables(
        np.stack(batch.columns).view(np.uint64) for batch in batches
    ):
        yield encode_blocks(table[0], table[1:])


def iter_block_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(len(batch)):
            yield from batch.slice(index, 1).to_pylist()


def table_of(row: dict) -> np.ndarray:
    """Decode a row from ``iter_block_rows`` into a table."""
    n_values = row["n_columns"] * row["n_rows"]
    data = np.frombuffer(pa.decompress(row["block"], row["n_bytes"], "zstd"), np.uint8)
    byte_planes = data[: _SHORT_BYTES * n_values].reshape(_SHORT_BYTES, n_values)
    short_codes = sum(
        plane.astype(np.uint32) << 8 * byte_index
        for byte_index, plane in enumerate(byte_planes)
    )
    values = (short_codes - 1).astype(np.uint64)
    values[short_codes == 0] = data[_SHORT_BYTES * n_values :].view(np.uint64)
    return values.reshape(row["n_columns"], row["n_rows"])


def _encode(values: np.ndarray) -> bytes:
    """Encode small values as ``value + 1`` in byte planes. Large values get a zero sentinel and are appended in order."""
    is_large = values >= 256**_SHORT_BYTES - 1
    short_codes = (values.astype(np.uint32) + 1) * ~is_large
    byte_planes = [
        (short_codes >> 8 * byte_index).astype(np.uint8)
        for byte_index in range(_SHORT_BYTES)
    ]
    return b"".join(part.tobytes() for part in [*byte_planes, values[is_large]])
