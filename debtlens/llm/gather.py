"""Helpers for materializing and aggregating intermediate results between operator steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from debtlens.session import session_settings
from debtlens.sources.storage import IntermediateTableScope, materialize

_BLOCK_VALUES = 4096
_BLOCK_SCHEMA = "start long, values binary"

_BATCH_BYTES = 1 << 22


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to a few megabytes for actions run inside this context.

    The executor and its Python worker hold several off-heap copies of each batch, and neither releases that memory.
    """
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and let Spark clean up its shuffle files, which are no longer needed."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, then delete the intermediate tables it created."""
    with IntermediateTableScope(spark) as scope:
        df = compute()
    result = store(df)
    scope.remove()
    return result


def sum_partition_vectors(
    df: DataFrame,
    compute_vector: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Apply ``compute_vector`` to each partition and sum the resulting vectors of length ``size``.

    The vectors are split into blocks, shuffled and summed on the executors, so the driver collects only
    one vector regardless of the number of partitions.
    """

    def split_into_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = compute_vector(batches).astype(np.float64)
        yield _to_record_batch(
            {
                start: vector[start : start + _BLOCK_VALUES]
                for start in range(0, size, _BLOCK_VALUES)
            }
        )

    def sum_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["values"]):
                sums[start] = sums.get(start, 0) + np.frombuffer(values.as_buffer())
        yield _to_record_batch(sums)

    total = np.zeros(size)
    for start, values in (
        df.mapInArrow(split_into_blocks, _BLOCK_SCHEMA)
        .repartition("start")
        .mapInArrow(sum_blocks, _BLOCK_SCHEMA)
        .collect()
    ):
        total[start : start + _BLOCK_VALUES] = np.frombuffer(values)
    return total


def _to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    nonzero_blocks = {
        start: values.tobytes() for start, values in blocks.items() if values.any()
    }
    return pa.record_batch(
        {
            "start": pa.array(nonzero_blocks, pa.int64()),
            "values": pa.array(nonzero_blocks.values(), pa.binary()),
        }
    )
