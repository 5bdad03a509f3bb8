"""Tests for individual cleaning rules, dimension building and the row audit."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from debtlens import Release
from debtlens.operators import cleaning, dimensions, quality
from debtlens.schemas import IDENTIFIERS
from debtlens.session import get_shuffle_partitions
from debtlens.sources.tables import RELEASE_TABLES, read_release
from tests.comparison import (
    assert_same_rows,
    get_query_plan,
    collect_rows,
    get_plan_operators,
)
from tests.samples import TOTAL, make_df, make_wide_row


def make_release(spark, wide_rows, country_meta=(("AAA", "North"),), series_meta=()):
    return Release(
        *(
            make_df(spark, name, rows)
            for name, rows in zip(
                RELEASE_TABLES, (wide_rows, country_meta, series_meta)
            )
        )
    )


def collect_panel_rows(release, *columns, **year_bounds):
    return collect_rows(
        cleaning.build_clean_panel(release, **year_bounds)
        .orderBy("debt_id")
        .select(*columns)
    )


def test_uses_only_available_years_in_range(spark):
    release = make_release(
        spark, [make_wide_row(y2005="1", y2006="2", y2007="3", y2010="4")]
    )
    assert collect_panel_rows(release, "year", start_year=1990, end_year=2006) == [
        (2005,),
        (2006,),
    ]
    assert cleaning.get_available_years(release.wide.drop("y2011"), 2010, 2012) == [
        2010,
        2012,
    ]


def test_missing_years_are_reported_before_missing_identifiers(spark):
    wide_df = make_df(spark, "debt_wide", []).drop("series_code", "country_name")
    with pytest.raises(ValueError, match="no year column from 1990 to 1995"):
        cleaning.get_available_years(wide_df, 1990, 1995)
    with pytest.raises(
        ValueError, match="lacks required columns: country_name, series_code"
    ):
        cleaning.get_available_years(wide_df)


def test_deduplicates_on_all_columns(spark):
    wide_rows = [
        make_wide_row(y2022="1"),
        make_wide_row(y2022=" 1\xa0"),
        make_wide_row(y2022="1", y2009="5"),
        make_wide_row(y2022="1.0"),
    ]
    assert collect_panel_rows(
        make_release(spark, wide_rows), "debt_id", "debt_value_usd"
    ) == [(1, 1), (2, 1), (3, 1)]


def test_keeps_zeros_and_negatives_and_drops_unparseable_values(spark):
    wide_rows = [
        make_wide_row(
            y2010="0",
            y2011="-5",
            y2012="2.5305E+12",
            y2013="..",
            y2014="NaN",
            y2015="1,000",
        )
    ]
    assert collect_panel_rows(
        make_release(spark, wide_rows), "debt_value_usd", "value_billions_usd"
    ) == [
        (0, 0),
        (-5, Decimal("-1e-8")),
        (2_530_500_000_000, Decimal("2530.5")),
    ]


def test_metadata_join_filters_and_fans_out_rows(spark):
    wide_rows = [
        make_wide_row(code, y2022="1") for code in ("AAA", "BLANK", "GROUP", "NONE")
    ]
    country_meta = [
        ("AAA", "South"),
        ("AAA", "North"),
        ("BLANK", "  "),
        ("GROUP", "NA"),
    ]
    assert collect_panel_rows(
        make_release(spark, wide_rows, country_meta), "country_code", "region", "topic"
    ) == [
        ("AAA", "North", None),
        ("AAA", "South", None),
        ("BLANK", "", None),
    ]


def test_optional_metadata_columns_may_be_absent(spark):
    full_release = make_release(
        spark,
        [make_wide_row(y2022="1")],
        [("AAA", "North", "Band 1")],
        [(TOTAL, "Stocks")],
    )
    minimal_release = Release(
        full_release.wide,
        full_release.country_meta.select("code", "region"),
        full_release.series_meta.select("code"),
    )
    assert collect_panel_rows(minimal_release, "region", "income_group", "topic") == [
        ("North", None, None)
    ]
    with pytest.raises(
        ValueError, match="country metadata lacks required columns: region"
    ):
        cleaning.select_country_attributes(full_release.country_meta.select("code"))


def test_extra_export_columns_do_not_cause_name_collisions(spark):
    base_release = make_release(spark, [make_wide_row(y2022="1")])
    extra_columns = dict.fromkeys(
        ["region", "source", "year", "index", "cell", "amounts", "measure_type"],
        F.lit("x"),
    )
    release = Release(
        base_release.wide.withColumns(extra_columns),
        base_release.country_meta,
        base_release.series_meta,
    )
    expected = collect_rows(cleaning.build_clean_panel(base_release))
    assert collect_rows(cleaning.build_clean_panel(release)) == expected
    assert collect_rows(dimensions.earliest_observations(release)) == [
        row[1:] for row in expected
    ]
    assert quality.profile_release(release).first().cleaned_rows == 1


def test_dimension_uses_first_observation_including_nulls(spark):
    wide_rows = [
        make_wide_row(country_name="Alpha", y2011="1"),
        make_wide_row(country_name="Zulu", y2010="1"),
    ]
    release = make_release(
        spark, wide_rows, [("AAA", "East", None), ("AAA", "West", "Band 1")]
    )
    countries = dimensions.country_dimension(cleaning.build_clean_panel(release))
    assert collect_rows(countries.select("country_name", "region", "income_group")) == [
        ("Zulu", "East", None)
    ]


def test_dimensions_match_with_and_without_surrogate_keys(spark, odd_dir):
    release = read_release(spark, odd_dir)
    star = dimensions.build_star(cleaning.build_clean_panel(release))
    earliest_df = dimensions.earliest_observations(release)
    assert_same_rows(
        dimensions.country_dimension(earliest_df), collect_rows(star.countries)
    )
    assert_same_rows(
        dimensions.indicator_dimension(earliest_df), collect_rows(star.indicators)
    )


def test_raw_rows_are_classified_by_first_matching_outcome(spark):
    wide_rows = [
        *[make_wide_row(y2022="1")] * 3,
        make_wide_row("NONE", counterpart_area_code="wld", series_name=None),
        make_wide_row("NONE", series_name=None),
        make_wide_row("NONE", y2009="1"),
        make_wide_row("NONE", y2022="1"),
        make_wide_row("GROUP", y2022="1"),
    ]
    release = make_release(
        spark, wide_rows, [("AAA", "North"), ("AAA", None), ("GROUP", None)]
    )
    assert dict(
        collect_rows(
            quality.classify_row_outcomes(release).select("outcome", "row_count")
        )
    ) == {
        "kept": 1,
        "duplicate": 2,
        "other_counterpart": 1,
        "other_series": 1,
        "no_values": 1,
        "no_metadata": 1,
        "no_region": 1,
    }


@pytest.mark.usefixtures("cluster_like")
def test_audit_deduplicates_and_joins_metadata_in_one_shuffle(spark):
    wide_rows = [
        make_wide_row(f"C{i % 1_000}", y2022=str(i % 2_000)) for i in range(3_000)
    ]
    outcomes = quality.classify_row_outcomes(
        make_release(spark, wide_rows, [(f"C{i}", "North") for i in range(900)])
    )
    assert (
        sum(
            "Exchange" in node.split("\n")[0] and "y2022" in node
            for node in get_query_plan(outcomes).split("\n\n")
        )
        == 1
    )
    expected_counts = [
        ("kept", 1_800, 900),
        ("no_metadata", 200, 100),
        ("duplicate", 1_000, 1_000),
    ]
    assert_same_rows(quality.outcome_counts(outcomes), expected_counts)


@pytest.mark.parametrize(
    ("countries", "key"), [(1_000, ["country_code"]), (3, IDENTIFIERS)]
)
def test_partition_key_balances_non_skewed_rows(spark, countries, key):
    wide_rows = [make_wide_row(f" C{i % countries}", f"S{i}") for i in range(3_000)] + [
        make_wide_row("HOT")
    ] * 1_000
    wide_df = make_df(spark, "debt_wide", wide_rows)
    partition_key, is_skewed = cleaning.choose_partition_key(wide_df)
    non_skewed_df = quality.count_copies(wide_df.filter(~is_skewed), partition_key)
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in collect_rows(
            non_skewed_df.select(F.spark_partition_id())
        )
    )
    assert partition_key == key
    assert non_skewed_df.filter("country_code = 'HOT'").isEmpty()
    assert partition_sizes.total() > 2_500 and max(partition_sizes.values()) <= len(
        wide_rows
    ) / get_shuffle_partitions(spark)


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize("countries", [2, 500])
def test_audit_deduplicates_rows_with_padded_null_and_skewed_keys(spark, countries):
    wide_rows = [
        make_wide_row(f"C{i % countries}", f"S{i}", y2022="1") for i in range(1_000)
    ]
    wide_rows += [
        row | {"country_code": f"{row['country_code']}\xa0"} for row in wide_rows[:100]
    ]
    wide_rows += [
        make_wide_row(None, y2022="1") | {"country_code": code}
        for code in (None, "NA", "", " NA ", " ")
    ]
    wide_rows += [{}, {"country_code": "null"}, {"series_code": ""}] * 100
    country_meta = [(f"C{i}", "North") for i in range(countries)] * 2 + [
        (None, "North"),
        (" NA", None),
    ]
    outcomes = quality.classify_row_outcomes(
        make_release(spark, wide_rows, country_meta)
    )
    expected_counts = [
        ("kept", 1_000, countries),
        ("duplicate", 401, min(countries, 100)),
        ("other_counterpart", 1, 0),
    ]
    assert_same_rows(
        quality.outcome_counts(outcomes),
        [*expected_counts, ("no_metadata", 2, 1), ("no_region", 1, 1)],
    )
    assert outcomes.filter("outcome = 'duplicate'").count() == 102


def test_dimensions_aggregate_before_sorting(spark):
    renamed_row = make_wide_row(y2010="1", y2012="3") | {
        "country_name": "Zed",
        "series_name": "Old debt (current US$)",
    }
    panel = cleaning.build_clean_panel(
        make_release(spark, [make_wide_row(y2011="2", y2012="4"), renamed_row])
    )
    countries = dimensions.country_dimension(panel)
    indicators = dimensions.indicator_dimension(panel)
    for dimension in (countries, indicators):
        operators = get_plan_operators(get_query_plan(dimension))
        assert "HashAggregate" in operators[: operators.index("Sort")]
    assert collect_rows(countries.select("country_code", "country_name")) == [
        ("AAA", "Zed")
    ]
    assert collect_rows(indicators.select("indicator_code", "indicator_name")) == [
        (TOTAL, "Old debt (current US$)")
    ]


def test_id_assignment_partition_count_scales_with_release_size(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "_ROWS_PER_SLICE", 100)
    wide_rows = [
        make_wide_row(series=f"S{i:04}", y2010=str(i + 1), y2011=str(i + 2_001))
        for i in range(2_000)
    ]
    panel = cleaning.build_clean_panel(make_release(spark, wide_rows))
    assert len(panel.inputFiles()) == 20
    assert_same_rows(
        panel.select("debt_id", "debt_value_usd"), [(i, i) for i in range(1, 4_001)]
    )
