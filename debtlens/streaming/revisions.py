"""Streaming tables built from the revision feed. Results are independent of arrival order and batch boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, TimestampType

from debtlens.datasets import Star
from debtlens.functions.dates import hours_between, utc_date
from debtlens.functions.numbers import sum_money
from debtlens.functions.text import unknown_if_empty
from debtlens.operators.history import country_amounts
from debtlens.operators.revisions import latest_revisions
from debtlens.schemas import (
    ID,
    MONEY,
    MONEY_SUM,
    OBSERVATION_KEY,
    TEXT,
    VALUE,
    YEAR,
    schema_of,
)
from debtlens.sources.storage import join_path
from debtlens.streaming.base import StreamJob, deduplicate_stream
from debtlens.streaming.tables import INITIAL_BATCH, BatchFolders, KeyedTable

_COUNT = LongType()

# A revision is late if it is received more than this many hours after its event time.
LATE_AFTER_HOURS = 24


class LatestValues(StreamJob):
    """Maintain the latest value and the revision count for each revised observation."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = schema_of(
            country_code=TEXT,
            indicator_code=TEXT,
            year=YEAR,
            revised_at=TimestampType(),
            revision_id=ID,
            debt_value_usd=MONEY,
            revision_count=_COUNT,
        )
        folders = BatchFolders(spark, join_path(folder, "latest_values"), schema)
        self.table = KeyedTable(folders, OBSERVATION_KEY, self._combine)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(stream_df)

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            self._combine(changes_df.withColumn("revision_count", F.lit(1))), batch_id
        )

    def read(self) -> DataFrame:
        is_withdrawn = F.isnull(VALUE).alias("is_withdrawn")
        return self.table.read().select(
            *OBSERVATION_KEY, "revision_id", VALUE, is_withdrawn, "revision_count"
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return latest_revisions(df, F.sum("revision_count").alias("revision_count"))


class RevisionActivity(StreamJob):
    """Count revisions, withdrawals and late arrivals by indicator and UTC revision date."""

    _KEY = ["revision_date", "indicator_code"]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = schema_of(
            revision_date=DateType(),
            indicator_code=TEXT,
            revision_count=_COUNT,
            withdrawal_count=_COUNT,
            late_count=_COUNT,
        )
        folders = BatchFolders(spark, join_path(folder, "activity"), schema)
        self.table = KeyedTable(folders, self._KEY, self._combine)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(stream_df).select(
            utc_date("revised_at").alias("revision_date"),
            "indicator_code",
            F.lit(1).alias("revision_count"),
            F.isnull(VALUE).cast("int").alias("withdrawal_count"),
            (hours_between("revised_at", "received_at") > LATE_AFTER_HOURS)
            .cast("int")
            .alias("late_count"),
        )

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(self._combine(changes_df), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def _combine(self, df: DataFrame) -> DataFrame:
        count_columns = ("revision_count", "withdrawal_count", "late_count")
        return df.groupBy(*self._KEY).agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )


class RegionTotals(StreamJob):
    """Maintain total debt by year and region, using each country's latest amount.

    The fact table is aggregated once, on the first run. Each micro-batch then updates the totals
    incrementally by subtracting the revised countries' previous amounts and adding their new ones.
    """

    _KEY = ["country_code", "year"]

    def __init__(self, star: Star, folder: str) -> None:
        super().__init__(star.facts.sparkSession, folder)
        self.star = star
        amounts_schema = schema_of(
            country_code=TEXT,
            year=YEAR,
            region=TEXT,
            debt_value_usd=MONEY_SUM,
            revised=BooleanType(),
        )
        totals_schema = schema_of(
            year=YEAR,
            region=TEXT,
            debt_value_usd=MONEY_SUM,
            country_count=_COUNT,
            revised_count=_COUNT,
        )
        self.amounts = KeyedTable(
            BatchFolders(self.spark, join_path(folder, "amounts"), amounts_schema),
            self._KEY,
        )
        self.totals = BatchFolders(
            self.spark, join_path(folder, "totals"), totals_schema
        )

    def prepare(self) -> None:
        if not self.totals.finished():
            baseline_df = self._with_region(
                country_amounts(self.star.total_debt()), revised=False
            )
            self.amounts.folders.write(baseline_df, INITIAL_BATCH)
            self.totals.write(
                _sum_region_deltas(
                    _signed_deltas(self.amounts.read(as_of=INITIAL_BATCH), 1)
                ),
                INITIAL_BATCH,
            )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        # A redelivered revision cannot change a max aggregate, so no separate deduplication state is needed.
        return latest_revisions(
            stream_df.filter(F.col("indicator_code") == self.star.total_code),
            key=self._KEY,
        )

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        latest_df = self.land(changes_df)
        self.amounts.upsert(self._with_region(latest_df, revised=True), batch_id)
        old_df, new_df = (
            self.amounts.read(as_of, keys=latest_df)
            for as_of in (batch_id - 1, batch_id)
        )
        deltas_df = _signed_deltas(old_df, -1).unionByName(_signed_deltas(new_df, 1))
        self.totals.write(
            _sum_region_deltas(self.totals.read([batch_id - 1]).unionByName(deltas_df)),
            batch_id,
        )
        self.totals.retire_before(batch_id - self.amounts.snapshot_every)

    def read(self) -> DataFrame:
        return self.totals.read(self.totals.finished()[-1:])

    def _with_region(self, amounts_df: DataFrame, revised: bool) -> DataFrame:
        return self.star.with_country(amounts_df).select(
            *self._KEY,
            unknown_if_empty("region").alias("region"),
            F.col(VALUE).cast(MONEY_SUM),
            F.lit(revised).alias("revised"),
        )


def _signed_deltas(amounts_df: DataFrame, sign: int) -> DataFrame:
    """Convert amounts to region total deltas (sign 1 adds, -1 subtracts), skipping withdrawn amounts."""
    return amounts_df.dropna(subset=VALUE).select(
        "year",
        "region",
        (F.col(VALUE) * sign).alias(VALUE),
        F.lit(sign).alias("country_count"),
        (F.col("revised").cast("int") * sign).alias("revised_count"),
    )


def _sum_region_deltas(deltas_df: DataFrame) -> DataFrame:
    totals_df = deltas_df.groupBy("year", "region").agg(
        sum_money(VALUE).alias(VALUE),
        F.sum("country_count").alias("country_count"),
        F.sum("revised_count").alias("revised_count"),
    )
    return totals_df.filter("country_count > 0")
