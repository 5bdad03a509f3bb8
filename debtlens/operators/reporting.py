"""Report metrics, tables and findings derived from the summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtlens.functions.formatting import format_billions, count_text, percent_text
from debtlens.functions.numbers import to_billions, percent, sum_or_zero
from debtlens.operators.ordering import number_rows
from debtlens.operators.scalars import with_scalar_columns
from debtlens.operators.summaries import Summaries, region_totals
from debtlens.schemas import VALUE


def _format_money(usd_col: str) -> Column:
    return format_billions(to_billions(F.col(usd_col)))


def _null_string() -> Column:
    return F.lit(None).cast("string")


def format_measures(facts: DataFrame) -> DataFrame:
    """Format each amount with two decimals for the report and one for the dashboard."""
    billions = F.col("value_billions_usd")
    return facts.select(
        "debt_id",
        format_billions(billions, 2).alias("report_text"),
        format_billions(billions, 1).alias("dashboard_text"),
    )


def top_n_concentration(debt: DataFrame, n: int = 10) -> DataFrame:
    """Compute the share of a year's total debt held by its ``n`` largest rows."""
    top_rows = debt.orderBy(F.desc(VALUE)).limit(n)
    sums = with_scalar_columns(
        top_rows.agg(sum_or_zero(VALUE).alias("top_usd")),
        debt.agg(sum_or_zero(VALUE).alias("total_usd")),
    )
    return sums.withColumn(
        "top_share_pct", percent(F.col("top_usd"), F.col("total_usd"))
    )


def _top_region(regions: DataFrame) -> DataFrame:
    return regions.orderBy(F.desc(VALUE), "region").limit(1)


def leading_region_share(debt: DataFrame) -> DataFrame:
    """Return the region with the largest share of a year's total debt. The total includes rows with a null region."""
    share = percent(F.col(VALUE), debt.agg(F.sum(VALUE)).scalar())
    return _top_region(region_totals(debt)).select(
        "region", "value_billions_usd", share.alias("share_pct")
    )


def _period_aggregates() -> list[Column]:
    first = F.min_by(VALUE, "year")
    last = F.max_by(VALUE, "year")
    return [
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        first.alias("first_usd"),
        last.alias("last_usd"),
        percent(last - first, first).alias("change_pct"),
    ]


def period_change(trend: DataFrame) -> DataFrame:
    """Compute the change in global debt from the first year of the trend to the last."""
    return trend.agg(*_period_aggregates())


def _top_k_with_position(
    df: DataFrame, k: int, *tiebreakers: Column | str
) -> DataFrame:
    """Return the ``k`` largest rows with their ``position``. Only those rows are collected in a single task."""
    top_rows = (
        df.select(F.struct(F.negative(VALUE), *tiebreakers).alias("_order"), "*")
        .orderBy("_order")
        .limit(k)
    )
    collected = top_rows.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("rows"))
    exploded = collected.select(F.posexplode("rows").alias("index", "row"))
    return exploded.select((F.col("index") + 1).alias("position"), "row.*").drop(
        "_order"
    )


def _rank_top_countries(top_countries: DataFrame, k: int) -> DataFrame:
    # The summary is a single sorted file without ids, so break ties by row order.
    return _top_k_with_position(
        top_countries.withColumn("line", F.monotonically_increasing_id()), k, "line"
    )


def key_metrics(headline: DataFrame) -> DataFrame:
    """Format the headline metrics as seven label/value rows."""
    metrics = {
        "Main reporting year": F.col("main_year").cast("string"),
        "Processed rows": count_text("row_count"),
        "Countries": count_text("country_count"),
        "Indicators": count_text("indicator_count"),
        "Total external debt": _format_money("total_external_debt_usd"),
        "Highest-debt country": F.col("top_country"),
        "Lowest-debt country": F.col("lowest_country"),
    }
    rows = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(label).alias("label"),
            value.alias("value"),
        )
        for position, (label, value) in enumerate(metrics.items(), start=1)
    ]
    return headline.select(F.inline(F.array(*rows)))


def country_league_table(top_countries: DataFrame, k: int = 10) -> DataFrame:
    ranked = _rank_top_countries(top_countries, k)
    return ranked.select(
        "position", "country_name", "region", _format_money(VALUE).alias("debt")
    )


def region_table(regions: DataFrame) -> DataFrame:
    numbered = number_rows(regions, [F.desc(VALUE), "region"], "position")
    table = numbered.select(
        F.col("position").cast("int"), "region", _format_money(VALUE).alias("debt")
    )
    return table.orderBy("position")


def indicator_table(indicator_totals: DataFrame, k: int = 10) -> DataFrame:
    ranked = _top_k_with_position(indicator_totals, k, "series_code", "series_name")
    return ranked.select(
        "position", "series_name", "measure_type", _format_money(VALUE).alias("value")
    )


def report_tables(summaries: Summaries) -> DataFrame:
    """Union the four report tables into rows of section, position, label, detail and value."""
    detail_cols = ("position", "label", "detail", "value")
    base_cols = ("position", "label", "value")
    sections = {
        "key_metrics": key_metrics(summaries.headline),
        "countries": country_league_table(summaries.top_countries).toDF(*detail_cols),
        "regions": region_table(summaries.region_totals).toDF(*base_cols),
        "indicators": indicator_table(summaries.indicator_totals).toDF(*detail_cols),
    }
    section_tables = (
        table.withColumn("section", F.lit(section))
        for section, table in sections.items()
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), section_tables
    )
    return combined.select("section", *detail_cols)


def findings(
    year: int,
    top_countries: DataFrame,
    regions: DataFrame,
    trend: DataFrame,
    n: int = 10,
) -> DataFrame:
    """Build five findings: total debt, top country, concentration, leading region and long-term change.

    Each row has a subject and formatted metrics (null where undefined), plus the rendered sentence.
    ``top_countries`` must contain at least the year's ``n`` largest rows.
    """
    metrics = with_scalar_columns(
        trend.agg(
            sum_or_zero(F.when(F.col("year") == year, F.col(VALUE))).alias("total_usd"),
            *_period_aggregates(),
        ),
        _rank_top_countries(top_countries, n).agg(
            F.min_by("country_name", "position").alias("country"),
            F.max(VALUE).alias("country_usd"),
            F.sum(VALUE).alias("top_usd"),
        ),
        _top_region(regions).select("region", F.col(VALUE).alias("region_usd")),
    )

    def format_share(usd_col: str) -> Column:
        return percent_text(percent(F.col(usd_col), F.col("total_usd")))

    period = F.concat("first_year", F.lit(" to "), "last_year")
    finding_specs = [
        (
            "All countries together owed %2$s in %1$s.",
            F.lit(str(year)),
            _format_money("total_usd"),
            _null_string(),
        ),
        (
            "The largest debtor was %1$s, owing %2$s.",
            F.col("country"),
            _format_money("country_usd"),
            _null_string(),
        ),
        (
            "The %1$s debtors held %3$s of the total.",
            F.lit(f"top {n}"),
            _null_string(),
            format_share("top_usd"),
        ),
        (
            "%1$s led the regions with %2$s, or %3$s.",
            F.col("region"),
            _format_money("region_usd"),
            format_share("region_usd"),
        ),
        (
            "Over %1$s the total moved by %3$s.",
            period,
            _null_string(),
            percent_text(F.col("change_pct")),
        ),
    ]
    rows = [
        _build_finding(position, *spec)
        for position, spec in enumerate(finding_specs, start=1)
    ]
    return metrics.select(F.inline(F.array(*rows)))


def _build_finding(
    position: int, template: str, subject: Column, money: Column, percentage: Column
) -> Column:
    format_args = [
        F.coalesce(text, F.lit("n/a")) for text in (subject, money, percentage)
    ]
    return F.struct(
        F.lit(position).alias("position"),
        subject.alias("subject"),
        money.alias("money_text"),
        percentage.alias("percent_text"),
        F.format_string(template, *format_args).alias("finding"),
    )
