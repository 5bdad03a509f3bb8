"""Transform a raw wide export into one typed, enriched and classified row per observation.

Filters, joins and classification run on the wide rows, before unpivoting increases the row count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtlens.config import ALL_CREDITORS_CODE, END_YEAR, START_YEAR
from debtlens.datasets import Release
from debtlens.functions.measures import is_debt_series, measure_type
from debtlens.functions.numbers import parse_decimal, to_rounded_billions
from debtlens.functions.sql_text import constant_array, quoted
from debtlens.functions.text import trim_sql, null_if_marker_sql
from debtlens.operators.ordering import explode_and_number_cells
from debtlens.schemas import (
    COUNTRY_ATTRIBUTES,
    IDENTIFIERS,
    SERIES_ATTRIBUTES,
    VALUE,
    YEAR,
    year_column,
)
from debtlens.session import get_shuffle_partitions
from debtlens.sources.storage import input_bytes, materialize

PANEL_COLUMNS = [
    *IDENTIFIERS,
    "year",
    "debt_value_usd",
    *COUNTRY_ATTRIBUTES,
    *SERIES_ATTRIBUTES,
    "measure_type",
    "value_billions_usd",
]

# Panel columns shared by all observations from the same wide row.
DESCRIPTION = [*IDENTIFIERS, *COUNTRY_ATTRIBUTES, *SERIES_ATTRIBUTES, "measure_type"]

# Sort order for assigning ``debt_id``: year, country name and series name, then all other columns.
PANEL_ORDER = list(
    dict.fromkeys(["year", "country_name", "series_name", *PANEL_COLUMNS])
)

# Approximate maximum number of selected rows per sort task, even if the session has few shuffle partitions.
_ROWS_PER_SLICE = 100_000

# Target input file size per deduplication task. The rows are many times larger in memory.
_EXPORT_BYTES_PER_TASK = 1 << 22

# Partition count multiplier when partitioning by key, which distributes rows less evenly.
_KEY_SLACK = 1.25


def require_columns(df: DataFrame, names: Sequence[str], table_name: str) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(
            f"The {table_name} lacks required columns: {', '.join(missing)}."
        )


def get_available_years(
    wide: DataFrame, start_year: int = START_YEAR, end_year: int = END_YEAR
) -> list[int]:
    """Return the years in the inclusive range that have a column. Validates the header without a Spark job."""
    columns = set(wide.columns)
    years = [
        year for year in range(start_year, end_year + 1) if year_column(year) in columns
    ]
    if not years:
        raise ValueError(
            f"The export has no year column from {start_year} to {end_year}."
        )
    require_columns(wide, IDENTIFIERS, "export")
    return years


def trim_cells(df: DataFrame) -> DataFrame:
    """Trim every column of an all-string DataFrame. Nulls are preserved and blank strings become empty."""
    return df.selectExpr(
        *(f"{trim_sql(column)} AS {column}" for column in map(quoted, df.columns))
    )


def normalize_cells(df: DataFrame) -> DataFrame:
    """Replace missing-value markers with null, then trim every column. A padded NA therefore stays a string."""
    columns = map(quoted, df.columns)
    return df.selectExpr(
        *(f"{trim_sql(null_if_marker_sql(column))} AS {column}" for column in columns)
    )


def _estimate_partition_count(df: DataFrame, multiplier: float = 1) -> int:
    min_partitions = math.ceil(input_bytes(df) / _EXPORT_BYTES_PER_TASK)
    return math.ceil(
        multiplier * max(get_shuffle_partitions(df.sparkSession), min_partitions)
    )


def choose_partition_key(wide: DataFrame) -> tuple[list[str], Column]:
    """Return a partition key for a raw export and a predicate matching the rows in skewed partitions.

    Uses the country code, falling back to all identifiers if most rows would land in skewed partitions.
    A partition is skewed if it would get more rows than ``deduplicate_with_counts`` assigns per partition
    without a key. Only the key columns are scanned to detect skew.
    """
    num_partitions = _estimate_partition_count(wide, _KEY_SLACK)
    for key in (["country_code"], IDENTIFIERS):
        # Matches the partition that ``repartition`` assigns to the normalised row.
        partition_id = F.pmod(
            F.hash(*(F.expr(trim_sql(null_if_marker_sql(name))) for name in key)),
            num_partitions,
        )
        row_counts = dict(wide.groupBy(partition_id).count().collect())
        total_rows = sum(row_counts.values())
        skewed = {
            pid: count
            for pid, count in row_counts.items()
            if count > _KEY_SLACK * total_rows / num_partitions
        }
        if sum(skewed.values()) <= total_rows / 2:
            break
    return key, partition_id.isin(list(skewed))


def deduplicate_with_counts(df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Deduplicate rows and count their occurrences in ``_copies``, scaling the partition count to the input size.

    Most rows are unique, so map-side aggregation would hold an entire input split in memory. Instead, rows are
    first repartitioned by content and split id, which also reduces heavily duplicated rows to one count per split.
    If ``key`` distributes the rows evenly, there is no such skew: they are shuffled once and stay partitioned by it.
    """
    columns = [quoted(name) for name in df.columns]
    if key:
        by_key = df.repartition(_estimate_partition_count(df, _KEY_SLACK), *key)
        return by_key.groupBy(*columns).agg(F.count("*").alias("_copies"))
    num_partitions = _estimate_partition_count(df)
    salted = df.withColumn("_split", F.spark_partition_id()).repartition(
        num_partitions, *columns, "_split"
    )
    partial_counts = salted.groupBy(*columns, "_split").agg(
        F.count("*").alias("_copies")
    )
    return (
        partial_counts.repartition(num_partitions, *columns)
        .groupBy(*columns)
        .agg(F.sum("_copies").alias("_copies"))
    )


def normalize_and_deduplicate(wide: DataFrame) -> DataFrame:
    """Normalise and deduplicate rows, comparing all columns, including unused years."""
    return deduplicate_with_counts(normalize_cells(wide)).drop("_copies")


def is_all_creditors(code: str = ALL_CREDITORS_CODE) -> Column:
    return F.col("counterpart_area_code") == code


def is_selected(counterpart: str = ALL_CREDITORS_CODE) -> Column:
    return is_all_creditors(counterpart) & is_debt_series(F.col("series_name"))


def filter_debt_series(
    wide: DataFrame, counterpart: str = ALL_CREDITORS_CODE
) -> DataFrame:
    """Filter to the all-creditor rows of debt series measured in current dollars."""
    return wide.filter(is_selected(counterpart))


def select_panel_rows(wide: DataFrame) -> DataFrame:
    """Normalise, filter and deduplicate a raw export to get the panel's input rows."""
    return deduplicate_with_counts(filter_debt_series(normalize_cells(wide))).drop(
        "_copies"
    )


def with_measure_type(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "measure_type", measure_type(F.col("series_code"), F.col("series_name"))
    )


def summarize_series_measures(wide: DataFrame) -> DataFrame:
    """Return the measure type and row count of each named series in a raw export."""
    series = trim_cells(wide.select("series_code", "series_name")).dropna(
        subset="series_name"
    )
    counts = series.groupBy("series_code", "series_name").agg(
        F.count("*").alias("row_count")
    )
    return with_measure_type(counts).select(
        "series_code", "series_name", "measure_type", "row_count"
    )


def _select_attributes(
    meta: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Select and normalise metadata attributes, aliasing ``code`` to ``key`` and filling missing columns with null."""
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in attributes
        if name not in meta.columns
    }
    return normalize_cells(
        meta.withColumns(missing_columns).select(F.col("code").alias(key), *attributes)
    )


def select_country_attributes(country_meta: DataFrame) -> DataFrame:
    require_columns(country_meta, ["code", "region"], "country metadata")
    return _select_attributes(country_meta, "country_code", COUNTRY_ATTRIBUTES)


def select_series_attributes(series_meta: DataFrame) -> DataFrame:
    require_columns(series_meta, ["code"], "series metadata")
    return _select_attributes(series_meta, "series_code", SERIES_ATTRIBUTES)


def select_countries_with_region(country_meta: DataFrame) -> DataFrame:
    """Return attributes of debtors with a region. The rest are country aggregates, which would double-count debt."""
    return select_country_attributes(country_meta).dropna(subset="region")


def join_attributes(
    df: DataFrame, countries: DataFrame, series: DataFrame
) -> DataFrame:
    """Inner join the country attributes and left join the series attributes.

    Attributes replace any export columns with the same name.
    """
    without_attributes = df.drop(*COUNTRY_ATTRIBUTES, *SERIES_ATTRIBUTES)
    return without_attributes.join(countries, "country_code").join(
        series, "series_code", "left"
    )


def enrich(df: DataFrame, country_meta: DataFrame, series_meta: DataFrame) -> DataFrame:
    """Join country and series attributes, dropping debtors without a region. Duplicate metadata keys fan out rows."""
    return join_attributes(
        df,
        select_countries_with_region(country_meta),
        select_series_attributes(series_meta),
    )


def _year_cells(years: Sequence[int]) -> Column:
    return F.array(*map(year_column, years))


def _parse_amounts(cells: Column) -> Column:
    return F.transform(cells, lambda cell: parse_decimal(cell))


def parse_year_amounts(years: Sequence[int]) -> Column:
    """Parse trimmed year columns into an array of amounts, with null for non-numeric values."""
    return _parse_amounts(_year_cells(years))


def observation_columns(years: Sequence[int]) -> dict[str, Column]:
    """Build the year and amount columns from the ``index`` and ``cell`` of an exploded ``parse_year_amounts`` array."""
    return {
        "year": F.get(constant_array(years), "index").cast(YEAR),
        VALUE: F.col("cell"),
        "value_billions_usd": to_rounded_billions(F.col("cell")),
    }


def unpivot_years(
    wide: DataFrame, id_columns: Sequence[str], years: Sequence[int]
) -> DataFrame:
    """Unpivot trimmed year columns to one row per numeric value. Zeros and negatives are kept; nothing is imputed."""
    parsed = wide.select(*id_columns, parse_year_amounts(years).alias("amounts"))
    exploded = parsed.select(
        *id_columns, F.posexplode_outer("amounts").alias("index", "cell")
    ).dropna(subset="cell")
    return exploded.withColumns(observation_columns(years)).drop("index", "cell")


def enrich_selected_rows(
    selected: DataFrame, country_meta: DataFrame, series_meta: DataFrame
) -> DataFrame:
    """Add metadata attributes and the measure type to the selected wide rows."""
    return enrich(with_measure_type(selected), country_meta, series_meta)


def to_observations(enriched: DataFrame, years: Sequence[int]) -> DataFrame:
    """Unpivot enriched wide rows into panel rows without ids."""
    return unpivot_years(enriched, DESCRIPTION, years).select(*PANEL_COLUMNS)


def build_clean_panel(
    release: Release, start_year: int = START_YEAR, end_year: int = END_YEAR
) -> DataFrame:
    """Build the cleaned panel for a release, with consecutive ``debt_id`` values starting at 1."""
    years = get_available_years(release.wide, start_year, end_year)
    return build_panel_with_ids(select_panel_rows(release.wide), release, years)


def build_panel_with_ids(
    selected: DataFrame, release: Release, years: Sequence[int]
) -> DataFrame:
    """Build the panel and assign ids, evaluating the release's selected rows only once.

    Identifiers sort the same way in every year, so only the wide rows need sorting
    and the much larger panel is never shuffled.
    """
    # Distinct wide rows can produce identical observations; a hash tiebreaker spreads them across sort partitions.
    row_hash = F.xxhash64("*").alias("hash")
    materialized = materialize(
        selected.select(*IDENTIFIERS, _year_cells(years).alias("cells"), row_hash)
    )
    df = _split_duplicate_key_rows(
        enrich_selected_rows(materialized, release.country_meta, release.series_meta),
        materialized,
    )
    sort_columns = [name for name in [*PANEL_ORDER, "hash"] if name in df.columns]
    nulls_last_key = F.expr(
        f"struct({', '.join(f'{name} IS NULL, {name}' for name in sort_columns)})"
    )
    min_partitions = math.ceil(materialized.count() / _ROWS_PER_SLICE)
    with_ids = explode_and_number_cells(
        df,
        nulls_last_key,
        DESCRIPTION,
        _parse_amounts(F.col("cells")),
        len(years),
        "debt_id",
        min_partitions,
    )
    return with_ids.withColumns(observation_columns(years)).select(
        "debt_id", *PANEL_COLUMNS
    )


def _split_duplicate_key_rows(enriched: DataFrame, selected: DataFrame) -> DataFrame:
    """Explode rows with duplicate identifiers into one row per non-null cell, setting the other cells to null.

    These rows sort by amount, so their order can differ by year and each exploded row gets its amount
    as a sort key. Splitting a row unnecessarily is harmless, so duplicates are detected cheaply
    using only a hash of the identifiers.
    """
    key_hash = F.xxhash64(*IDENTIFIERS)
    duplicate_hashes = materialize(
        selected.groupBy(key_hash.alias("rival"))
        .count()
        .filter("count > 1")
        .drop("count")
    )

    def mask_other_cells(cell: Column, index: Column) -> Column:
        return F.when(
            cell.isNotNull(),
            F.transform("cells", lambda _, position: F.when(position == index, cell)),
        )

    is_duplicate = F.isnotnull("rival")
    arrays = F.when(
        is_duplicate, F.array_compact(F.transform("cells", mask_other_cells))
    ).otherwise(F.array("cells"))
    split = enriched.join(
        duplicate_hashes, key_hash == F.col("rival"), "left"
    ).withColumn("cells", F.explode(arrays))
    return split.withColumn(
        VALUE, F.when(is_duplicate, parse_decimal(F.array_max("cells")))
    )
