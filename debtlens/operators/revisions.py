"""Revisions to the fact table: updates, inserts and deletes.

Revisions of an observation are ordered by ``revised_at`` and then ``revision_id``, never by arrival
time. Rows with the same id are duplicates. A null amount deletes the observation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debtlens.datasets import Star
from debtlens.functions.dates import utc_date
from debtlens.functions.numbers import sum_money, to_rounded_billions
from debtlens.operators.history import amounts, country_amounts
from debtlens.operators.ordering import number_rows, with_neighbours
from debtlens.operators.scalars import with_scalar_columns
from debtlens.schemas import FACTS, ID, MONEY_SUM, OBSERVATION_KEY, SERIES_KEY, VALUE
from debtlens.sources.storage import materialize

REVISION_ORDER = ["revised_at", "revision_id"]

# A revised amount is assumed to be in thousands if the stored-to-revised ratio is in this range.
UNIT_ERROR_RATIO_RANGE = (300, 3_000)

_LOWEST_ID, _HIGHEST_ID = -(2**63), 2**63 - 1


def latest_revisions(
    revisions: DataFrame, *extra_aggs: Column, key: Sequence[str] = OBSERVATION_KEY
) -> DataFrame:
    """Return the timestamp, id and amount of each observation's latest revision, plus any ``extra_aggs``.

    Uses an aggregate rather than a window, as it is partially computed before the shuffle and supports streaming.
    """
    latest = revisions.groupBy(*key).agg(
        F.max(F.struct(*REVISION_ORDER, VALUE)).alias("latest"), *extra_aggs
    )
    extra_cols = latest.columns[len(key) + 1 :]
    return latest.select(*key, "latest.*", *extra_cols)


def revision_history(revisions: DataFrame) -> DataFrame:
    """Return each distinct revision with its version number, validity period and change from the previous version."""
    deduplicated = revisions.select(*OBSERVATION_KEY, *REVISION_ORDER, VALUE).distinct()
    return with_neighbours(
        deduplicated, OBSERVATION_KEY, REVISION_ORDER, [VALUE]
    ).select(
        "revision_id",
        *OBSERVATION_KEY,
        F.col("position").alias("version"),
        VALUE,
        (F.col(VALUE) - F.col(f"previous.{VALUE}")).cast(MONEY_SUM).alias("change_usd"),
        F.col("revised_at").alias("valid_from"),
        F.col("next.revised_at").alias("valid_to"),
    )


def debt_vintages(star: Star, revisions: DataFrame) -> DataFrame:
    """Compute each year's global debt as of the end of every month in which it received revisions.

    This shows how much a total changed after publication. Unknown countries are excluded.
    """
    key = ["country_code", "year"]
    baseline = country_amounts(star.total_debt()).withColumnRenamed(VALUE, "stored_usd")
    monthly_latest = (
        revisions.filter(F.col("indicator_code") == star.total_code)
        .groupBy(*key, F.last_day(utc_date("received_at")).alias("known_at"))
        .agg(F.max(F.struct(*REVISION_ORDER, VALUE)).alias("latest"))
    )
    # The baseline amount has a null month and sorts first. Each row then gives the effective amount.
    timeline = star.with_country(
        monthly_latest.unionByName(baseline, allowMissingColumns=True)
    )
    month_window = Window.partitionBy(*key).orderBy(F.asc_nulls_first("known_at"))
    effective_amount = F.zeroifnull(
        F.coalesce("stored_usd", F.max("latest").over(month_window)[VALUE])
    )
    change = F.col("in_force") - F.zeroifnull(F.lag("in_force").over(month_window))
    changes = timeline.withColumn("in_force", effective_amount).withColumn(
        "change", change
    )

    monthly_changes = changes.groupBy("year", "known_at").agg(
        F.count_if(F.col("change") != 0).alias("changed_countries"),
        sum_money("change").alias("change_usd"),
    )
    running_total = F.sum("change_usd").over(
        Window.partitionBy("year").orderBy(F.asc_nulls_first("known_at"))
    )
    return monthly_changes.withColumn(VALUE, running_total.cast(MONEY_SUM)).dropna(
        subset="known_at"
    )


def detect_unit_errors(facts: DataFrame, revisions: DataFrame) -> DataFrame:
    """Find revisions that are about a thousandth of their series' stored amount, which suggests a unit error.

    Each revision is compared with the nearest year that has a non-zero amount; ties go to the earlier year.
    """
    non_zero_entry = F.when(F.col(VALUE) != 0, F.struct("year", VALUE))
    histories = (
        amounts(facts)
        .groupBy(*SERIES_KEY)
        .agg(F.collect_list(non_zero_entry).alias("history"))
    )
    revised_series = materialize(revisions.select(*SERIES_KEY).distinct())
    matched_histories = materialize(
        histories.join(revised_series, SERIES_KEY, "left_semi")
    )

    candidates = (
        revisions.select("revision_id", *OBSERVATION_KEY, VALUE)
        .filter(F.col(VALUE) != 0)
        .distinct()
    )
    by_distance = F.transform(
        "history",
        lambda entry: F.struct(
            F.abs(entry["year"].cast("int") - F.col("year")), entry.alias("cell")
        ),
    )
    joined = candidates.join(matched_histories, SERIES_KEY).withColumn(
        "nearest", F.array_min(by_distance)["cell"]
    )
    revised_abs = F.abs(VALUE)
    stored_abs = F.abs(f"nearest.{VALUE}")
    return joined.filter(
        stored_abs.between(*(revised_abs * ratio for ratio in UNIT_ERROR_RATIO_RANGE))
    ).selectExpr(
        *candidates.columns,
        "nearest.year AS stored_year",
        f"nearest.{VALUE} AS stored_usd",
    )


def find_unknown_code_revisions(star: Star, revisions: DataFrame) -> DataFrame:
    """Return the distinct revisions with an unknown country or indicator code, with a flag for each."""
    flagged = revisions.distinct()
    for dim_name, dim_df in (
        ("country", star.countries),
        ("indicator", star.indicators),
    ):
        known_codes = dim_df.select(
            f"{dim_name}_code", F.lit(False).alias(f"unknown_{dim_name}")
        )
        flagged = flagged.join(known_codes, f"{dim_name}_code", "left").fillna(
            True, [f"unknown_{dim_name}"]
        )
    unmatched = flagged.filter("unknown_country OR unknown_indicator")
    return unmatched.select(*revisions.columns, "unknown_country", "unknown_indicator")


def latest_valid_revisions(star: Star, revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each observation with known country and indicator codes."""
    return star.of_known_indicators(latest_revisions(revisions)).join(
        star.countries, "country_code", "left_semi"
    )


def apply_revisions(
    star: Star, revisions: DataFrame, latest: DataFrame | None = None
) -> DataFrame:
    """Merge each observation's latest revision and return the full fact table with the applied ``revision_id``.

    An updated observation becomes one row that keeps its lowest id, an inserted one gets an unused id, and
    one with a null amount is deleted. Revisions with unknown codes are ignored. Pass ``latest`` to reuse
    an already materialized ``latest_valid_revisions`` result. The facts are read and joined once.

    The facts may be the output of an earlier call. ``revisions`` must then include the revisions applied by
    that call, or a late-arriving older revision could not be distinguished from a newer one.
    """
    facts = star.facts
    if "revision_id" not in facts.columns:
        facts = facts.withColumn("revision_id", F.lit(None).cast(ID))
    latest = (
        materialize(latest_valid_revisions(star, revisions))
        if latest is None
        else latest
    )
    flagged = facts.join(
        latest.select(*OBSERVATION_KEY, F.lit(1).alias("revised")),
        OBSERVATION_KEY,
        "left",
    )
    flagged = materialize(flagged.fillna({"revised": 0}), partition_by=["revised"])
    matched_facts = flagged.filter("revised = 1")
    if "revision_id" in star.facts.columns:
        _validate_revision_history(matched_facts, revisions)

    existing_ids = matched_facts.groupBy(*OBSERVATION_KEY).agg(
        F.min("debt_id").alias("held_id")
    )
    upserts = latest.dropna(subset=VALUE).join(existing_ids, OBSERVATION_KEY, "left")
    # New observations sort first, so they are numbered from 1.
    numbered = number_rows(
        upserts, [F.asc_nulls_first("held_id"), *OBSERVATION_KEY], "number"
    )
    new_id = F.lit(
        _find_free_id_range_start(flagged, numbered.filter(F.isnull("held_id")))
    ) + (F.col("number") - 1)
    revised = numbered.withColumns(
        {
            "debt_id": F.coalesce("held_id", new_id),
            "value_billions_usd": to_rounded_billions(F.col(VALUE)),
        }
    )
    columns = [*FACTS.names, "revision_id"]
    return (
        flagged.filter("revised = 0").select(*columns).union(revised.select(*columns))
    )


def _validate_revision_history(matched_facts: DataFrame, revisions: DataFrame) -> None:
    orphaned_row = (
        matched_facts.dropna(subset="revision_id")
        .join(revisions, "revision_id", "left_anti")
        .first()
    )
    if orphaned_row:
        raise ValueError(
            f"The facts hold revision {orphaned_row.revision_id}, which is not among the revisions given."
        )


def _find_free_id_range_start(facts: DataFrame, inserts: DataFrame) -> int:
    """Return the start of an unused id range that fits the inserted rows, above all existing ids if possible."""
    max_id, insert_count = with_scalar_columns(
        facts.agg(F.max("debt_id").alias("highest")), inserts.groupBy().count()
    ).first()
    if (max_id or 0) + insert_count <= _HIGHEST_ID:
        return min((max_id or 0) + 1, _HIGHEST_ID)
    # Appending would overflow the 64-bit id range. Split it into 65,536 blocks and look for a gap between them.
    blocks = (
        facts.groupBy(F.shiftright("debt_id", 48))
        .agg(F.min("debt_id"), F.max("debt_id"))
        .collect()
    )
    gap_start = _LOWEST_ID
    for _, block_min, block_max in sorted(blocks):
        if block_min - gap_start >= insert_count:
            return gap_start
        gap_start = block_max + 1
    raise ValueError(f"The fact table has no run of {insert_count} unused ids.")
