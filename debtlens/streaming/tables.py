"""Parquet sink tables for streaming jobs, partitioned by batch id.

Each micro-batch overwrites its own partition, and readers see only committed partitions. Writes are
therefore idempotent: replaying a batch after a restart neither loses nor duplicates rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from debtlens.sources.storage import (
    ManagedFolders,
    join_path,
    exists,
    list_names,
    create_small_dataframe,
    touch,
)

_BATCH_COLUMN = "batch"

# Marks a partition as committed. Hadoop's _SUCCESS marker is not used because it can be disabled.
_COMMIT_MARKER = "_COMMITTED"

# Batch id reserved for a table's initial state; streaming batch ids start at 0.
INITIAL_BATCH = -1


class BatchFolders:
    """Manage a table's partition directories, one per batch id."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._labelled = StructType([*schema, StructField(_BATCH_COLUMN, LongType())])
        self._own = ManagedFolders(spark)

    def _folder(self, batch_id: int) -> str:
        return join_path(self.path, f"{_BATCH_COLUMN}={batch_id}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._own.write(df.select(*self.schema.names), self._folder(batch_id), batch_id)
        touch(self.spark, join_path(self._folder(batch_id), _COMMIT_MARKER))

    def retire_before(self, batch_id: int) -> None:
        """Delete the partitions this run wrote before ``batch_id``. Partitions from previous runs are retained."""
        self._own.remove_before(batch_id)

    def finished(self) -> list[int]:
        """Return the committed batch ids in ascending order. Only the latest batch can be uncommitted."""
        name_parts = (name.partition("=") for name in list_names(self.spark, self.path))
        ids = sorted(
            int(value) for column, _, value in name_parts if column == _BATCH_COLUMN
        )
        return (
            ids
            if ids
            and exists(self.spark, join_path(self._folder(ids[-1]), _COMMIT_MARKER))
            else ids[:-1]
        )

    def read_labelled(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the batch id partition column."""
        if not batch_ids:
            return create_small_dataframe(self.spark, [], self._labelled)
        reader = self.spark.read.schema(self._labelled).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids))

    def read_all(self) -> DataFrame:
        """Read all committed batches as a single partitioned table."""
        committed_ids = self.finished()
        if not committed_ids:
            return self.read([])
        df = self.spark.read.schema(self._labelled).parquet(self.path)
        return df.filter(F.col(_BATCH_COLUMN) <= committed_ids[-1]).drop(_BATCH_COLUMN)

    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        return self.read_labelled(batch_ids).drop(_BATCH_COLUMN)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key.

    A batch writes only its changed rows, so its cost doesn't grow with the table. Every
    ``snapshot_every``-th batch writes a full snapshot, which bounds the number of partitions a reader
    merges, and deletes the partitions superseded by the previous snapshot. Reads return the latest row
    per key, unless ``combine`` is provided to aggregate all versions of a key into one row.
    """

    folders: BatchFolders
    key: Sequence[str]
    combine: Callable[[DataFrame], DataFrame] | None = None
    snapshot_every: int = 20

    def _last_snapshot(self, batch_id: int) -> int:
        return batch_id - (batch_id - INITIAL_BATCH) % self.snapshot_every

    def _batches_up_to(self, max_batch_id: int | None) -> list[int]:
        ids = [
            batch_id
            for batch_id in self.folders.finished()
            if max_batch_id is None or batch_id <= max_batch_id
        ]
        return [
            batch_id for batch_id in ids if batch_id >= self._last_snapshot(ids[-1])
        ]

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of changes. ``changes_df`` must contain at most one row per key."""
        if batch_id == self._last_snapshot(batch_id):
            existing_df = self.folders.read_labelled(self._batches_up_to(batch_id - 1))
            changes_df = self._current(
                existing_df.unionByName(
                    changes_df.withColumn(_BATCH_COLUMN, F.lit(batch_id))
                )
            )
        self.folders.write(changes_df, batch_id)
        self.folders.retire_before(self._last_snapshot(batch_id) - self.snapshot_every)

    def read(
        self, as_of: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of batch ``as_of`` (the latest by default), optionally filtered to ``keys``."""
        batch_ids = self._batches_up_to(as_of)
        versions_df = self.folders.read_labelled(batch_ids)
        if keys is not None:
            versions_df = versions_df.join(keys, list(self.key), "left_semi")
        return (
            self._current(versions_df) if len(batch_ids) > 1 else versions_df
        ).select(*self.folders.schema.names)

    def _current(self, versions_df: DataFrame) -> DataFrame:
        if self.combine:
            return self.combine(versions_df)
        value_cols = [
            name for name in self.folders.schema.names if name not in self.key
        ]
        return versions_df.groupBy(*self.key).agg(
            *(F.max_by(name, _BATCH_COLUMN).alias(name) for name in value_cols)
        )
