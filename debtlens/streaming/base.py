"""Shared streaming components: the file source, deduplication and the job lifecycle."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from debtlens.session import session_settings
from debtlens.sources.storage import join_path, require_path

# Late rows must not be dropped, so there is no watermark and state is unbounded. RocksDB keeps state
# off-heap and checkpoints only the changelog. Existing session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

FILES_PER_BATCH = 10_000


def read_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet table ``name`` as a streaming file source."""
    require_path(spark, join_path(folder, f"{name}.parquet"), "the table to stream")
    # A brace glob can match a single file, whereas a non-glob path must be a directory.
    pattern = join_path(folder, f"{{{name}.parquet}}")
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it, however late its duplicates arrive.

    Uses an aggregation because streaming ``dropDuplicates`` has no map-side combine, so a heavily duplicated
    row would overload one task. A row is new if all its occurrences have the same batch timestamp.
    """
    grouped = stream.withColumn("_seen", F.current_timestamp()).groupBy(*stream.columns)
    return (
        grouped.agg((F.min("_seen") == F.max("_seen")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


class StreamJob(ABC):
    """Base class for streaming queries that incrementally update an output table.

    The checkpoint and tables are stored in ``folder``. Restarting with the same folder resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self) -> None:
        """Write any initial data required by the first micro-batch. No-op by default."""

    @abstractmethod
    def changes(self, stream: DataFrame) -> DataFrame:
        """Apply the stateful transformation that emits each micro-batch's new or updated rows."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the changes from one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last completed micro-batch."""

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or, if unset, running until available input is processed.

        The first run fixes the number of state stores: ``state_partitions``, or the session's shuffle partitions.
        """
        settings = {
            key: value
            for key, value in STATE_SETTINGS.items()
            if self.spark.conf.get(key, None) is None
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        self.prepare()
        writer = (
            self.changes(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", join_path(self.folder, "checkpoint"))
            .foreachBatch(self.store)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with session_settings(self.spark, settings):
            return writer.start()

    def catch_up(
        self, stream: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all available input, stop, and return the output table."""
        self.start(stream, state_partitions=state_partitions).awaitTermination()
        return self.read()

    def land(self, batch_df: DataFrame) -> DataFrame:
        """Stage a micro-batch as Parquet, overwriting the previous one, and read it back as a batch DataFrame.

        State is then updated only once, even if the rows are reused. Downstream joins also get adaptive
        query execution and its skew handling, which Spark disables in stateful streams.
        """
        path = join_path(self.folder, "incoming")
        batch_df.write.parquet(path, mode="overwrite")
        return self.spark.read.schema(batch_df.schema).parquet(path)
