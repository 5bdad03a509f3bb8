"""NumPy utilities for splitting and hashing the words of Arrow text columns inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = b" \t\n\v\f\r"

# A task processes this much text at a time, which bounds its memory regardless of Spark's batch size.
CHUNK_BYTES = 1 << 20

# Words up to this length are hashed with vectorized operations, eight bytes at a time.
_SHORT_WORD_BYTES = 32


class Words(NamedTuple):
    """The words of a batch of texts. Text ``i`` contains words ``bounds[i]`` to ``bounds[i + 1]``, end exclusive."""

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        lengths = self.ends - self.starts
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        byte_masks = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
        hashes = splitmix64(lengths.view(np.uint64))
        remaining = slice(None)
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            block = (
                blocks[self.starts[remaining] + offset]
                & byte_masks[np.minimum(lengths[remaining] - offset, 8)]
            )
            hashes[remaining] = splitmix64(hashes[remaining] ^ block)
            remaining = np.flatnonzero(lengths > offset + 8)
        for index in remaining:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``CHUNK_BYTES`` of ``text`` each. Individual texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from split_batch_by_size(batch, sizes)


def split_batch_by_size(
    batch: pa.RecordBatch, sizes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a batch between rows each time their cumulative ``sizes`` reach another multiple of ``CHUNK_BYTES``."""
    for start, end in zip(*find_runs((np.cumsum(sizes) - sizes) // CHUNK_BYTES)):
        yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and the offsets delimiting each text. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def binary_array(data, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of a buffer between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
    """Split texts into words delimited by any byte in ``separators``."""
    data, offsets = text_bytes(texts)
    in_word = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise into order-sensitive hashes."""
    return splitmix64(first * np.uint64(0x9E3779B97F4A7C15) + second)


def sliding_reduce(values: np.ndarray, window_size: int, combine) -> np.ndarray:
    """Reduce each sliding window by combining overlapping halves, in O(log ``window_size``) steps."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size = current_size + step
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the sizes of contiguous groups."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - np.repeat(
        counts_to_offsets(counts)[:-1], counts
    )


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the runs in which all columns are constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:]


def list_array(counts: np.ndarray, values) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and the list lengths in ``counts``."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)
