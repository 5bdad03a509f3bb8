"""Hadoop file system helpers and intermediate tables in the shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from debtlens.session import is_local

_recorded_tables: ContextVar[list[str]] = ContextVar("recorded_tables")


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def _resolve_hadoop_path(spark: SparkSession, path: str, parse: Callable = str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(parse(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's input files from file metadata, or zero if it has none."""
    uri_class = rows.sparkSession._jvm.java.net.URI
    resolved_paths = (
        _resolve_hadoop_path(rows.sparkSession, path, uri_class)
        for path in rows.inputFiles()
    )
    return sum(
        file_system.getFileStatus(hadoop_path).getLen()
        for file_system, hadoop_path in resolved_paths
    )


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return the path if it exists, otherwise raise ``FileNotFoundError`` describing the missing input."""
    if not exists(spark, path):
        raise FileNotFoundError(
            f"Cannot find {description} at {path}. Run the job that writes it first."
        )
    return path


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a directory if it doesn't exist and return its fully qualified URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


class ManagedFolders:
    """Tracks the Parquet directories created by this run, so they can be safely deleted."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._written: dict[int, str] = {}

    def write(self, rows: DataFrame, path: str, version: int) -> None:
        """Overwrite the directory at ``path``, tracking it for cleanup only if it didn't already exist."""
        is_new = not exists(self._spark, path)
        rows.write.parquet(path, mode="overwrite")
        if is_new:
            self._written[version] = path

    def remove_before(self, min_version: int) -> None:
        for expired_version in [
            version for version in self._written if version < min_version
        ]:
            file_system, hadoop_path = _resolve_hadoop_path(
                self._spark, self._written.pop(expired_version)
            )
            file_system.delete(hadoop_path, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="debtlens-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the checkpoint directory."""
    return join_path(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


class IntermediateTableScope:
    """Tracks the tables written by ``materialize`` in a ``with`` block, for cleanup once they are no longer needed.

    Each table is registered with the writing thread's innermost scope. Exiting the scope does not delete them.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._written: list[str] = []

    def __enter__(self) -> IntermediateTableScope:
        self._outer = _recorded_tables.set(self._written)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _recorded_tables.reset(self._outer)

    def remove(self) -> None:
        while self._written:
            file_system, hadoop_path = _resolve_hadoop_path(
                self._spark, self._written.pop()
            )
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table in the checkpoint directory and read it back.

    The result is computed once and survives executor loss. This also makes an aggregate safe to
    join: Spark knows its size and broadcasts it only if it is small, and can otherwise split
    skewed partitions, which it doesn't do in a stage that also aggregates.
    The table is deleted on application exit, or earlier by ``IntermediateTableScope.remove``.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, "step")
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    _recorded_tables.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def save_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
