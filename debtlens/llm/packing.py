"""Bin-pack tokenized documents into as few fixed-capacity sequences as possible.

Only the histogram of piece lengths is collected to the driver. The resulting plan has one slot per piece, and
pieces are assigned in order to slots of their length, which avoids moving them all through a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.llm.columns import select_texts
from debtlens.llm.configuration_lp import Configuration, plan_sequences
from debtlens.llm.gather import store
from debtlens.llm.tokens import Encoder
from debtlens.llm.words import (
    binary_array,
    counts_to_offsets,
    expand_group_indices,
    iter_text_chunks,
)
from debtlens.operators.ordering import number_rows

SEQUENCE_CAPACITY = 2048


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split into pieces of ``capacity`` tokens; the first may be shorter.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and the token
    ``ids`` as little-endian uint32 values. A null or empty text produces one piece containing only ``eos_id``.
    Rows with duplicate or null document ids each produce their own pieces.
    """
    encoder = Encoder(tokenizer_path)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            ids, bounds = encoder.encode(chunk["text"])
            ids = np.insert(ids, bounds[1:], eos_id).astype("<u4")
            sizes = np.diff(bounds) + 1
            row_indices, piece_indices = expand_group_indices(-(-sizes // capacity))
            ends = (sizes[row_indices] - 1) % capacity + 1 + piece_indices * capacity
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": binary_array(ids, ids.itemsize * counts_to_offsets(lengths)),
                }
            )

    return select_texts(docs).mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it. Sequences are numbered from 0 and have no gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns pass through,
    but existing ``sequence_id`` and ``offset`` columns are replaced. Pieces of equal length are assigned slots in
    id order, and duplicate rows each get their own slot. Empty input returns no rows.
    """
    row = F.struct("*").alias("row")
    key = F.monotonically_increasing_id().alias("key")
    keyed_pieces = store(pieces.drop("sequence_id", "offset").select(row, key))
    piece_metadata = keyed_pieces.select("key", "row.length", "row.doc_id", "row.piece")
    counts = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in piece_metadata.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}.")
        counts[length] = count
    run_starts, first_sequence_ids, offsets = _build_slot_runs(plan_sequences(counts))

    def assign_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot_indices = batch["number"].to_numpy() - 1
            run_indices = np.searchsorted(run_starts, slot_indices, "right") - 1
            sequence_ids = (
                first_sequence_ids[run_indices] + slot_indices - run_starts[run_indices]
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "sequence_id": sequence_ids,
                    "offset": offsets[run_indices],
                }
            )

    # Sort and assign slots on the metadata alone, so the payload is shuffled only once.
    numbered = number_rows(
        piece_metadata, ["length", "doc_id", "piece", "key"], "number"
    )
    assignments = numbered.mapInArrow(
        assign_slots, "key long, sequence_id long, offset long"
    )
    return keyed_pieces.join(assignments.hint("shuffle_hash"), "key").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated token ``ids`` and its pieces' start ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )


def _build_slot_runs(
    plan: Mapping[Configuration, int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first slot index, first sequence id and offset of each run of slots, sorted by piece length."""
    runs = [
        (length, first_sequence_id, offset, run_size)
        for (configuration, run_size), first_sequence_id in zip(
            plan.items(), accumulate(plan.values(), initial=0)
        )
        for length, offset in zip(configuration, accumulate(configuration, initial=0))
    ]
    _, first_sequence_ids, offsets, run_sizes = (
        np.array(sorted(runs), np.int64).reshape(-1, 4).T
    )
    return counts_to_offsets(run_sizes)[:-1], first_sequence_ids, offsets
