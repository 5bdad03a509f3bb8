"""Tests that compare query results on small synthetic datasets with hand-calculated values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from debtlens.operators import reporting
from debtlens.operators.summaries import summarize
from debtlens.queries import (
    analytics,
    deliveries,
    release,
    report,
    research,
    revisions,
    warehouse,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import (
    HEADER,
    TOTAL,
    TOTAL_DEBT_NAME,
    make_fact_row,
    make_revision_row,
    make_star_from_facts,
    make_wide_row,
    write_tables,
)


def make_counterpart_row(debtor, creditor, amount):
    return make_wide_row(debtor, y2022=amount) | {"counterpart_area_code": creditor}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    facts = [
        ("A", 10, 2019),
        ("A", 40),
        ("B", 30, 2019),
        ("B", 25, 2021),
        ("B", 20),
        ("C", 20),
    ]
    facts += [("A", 4_000, 2022, "S1"), ("A", 5_000, 2022, "S1")]
    country_amounts = [("A", "0,100.0"), ("B", ",7"), ("B", ",9")]
    records = [
        f"Land,{code},All,WLD,{TOTAL_DEBT_NAME},{TOTAL},{amounts}"
        for code, amounts in country_amounts
    ]
    delivery_csv = "\n".join([f"{HEADER},2021,2022", *records])
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        countries=[
            ("A", "Ada", None, "North", "Low"),
            ("B", "Twin", None, "South", "Low"),
            ("C", "Twin"),
        ],
        indicators=[(TOTAL, "Total", "total"), ("S1", "Bonds", "stock")],
        debt_data=[
            make_fact_row(debt_id, *row) for debt_id, row in enumerate(facts, 1)
        ],
        debt_revisions=[
            *[make_revision_row(1, "A", 50, hour=2)] * 2,
            make_revision_row(2, "A", 45, hour=1, delay=timedelta(days=40)),
            make_revision_row(3, "B", None, delay=timedelta(days=40)),
            make_revision_row(4, "A", 9, indicator="S1"),
        ],
        stage_countries=[("A", "Ada"), ("A", "Again"), ("TOOLONG", None)],
        stage_indicators=[("S1", "Bonds")],
        stage_debt_data=[
            ("7", "A", "S1", "2022", "1", "0"),
            ("007", "a", "S1", "FY22", "1", None),
        ],
        debt_wide=[
            *(
                make_counterpart_row("A", *claim)
                for claim in [("WLD", "100"), ("B", "60"), (" b", "50"), ("X", "30")]
            ),
            *(
                make_counterpart_row("B", *claim)
                for claim in [("WLD", "25"), ("X", "30")]
            ),
            make_counterpart_row("C", "WLD", "1"),
            make_counterpart_row("GROUP", "X", "999"),
        ],
        country_meta=[
            *[("A", "North")] * 2,
            ("B", "South"),
            ("C", "South"),
            ("GROUP", None),
        ],
        series_meta=[(TOTAL,)],
        export_files=[(1, "delivery.csv", delivery_csv.encode())],
    )


def make_timestamp(hour):
    return datetime(2024, 1, 1, hour)


CASES = [
    (analytics.records_per_country, "true", [("Ada", 4), ("Twin", 4)]),
    (analytics.average_per_country, "true", [("Ada", 25.0), ("Twin", 23.75)]),
    (
        analytics.total_per_indicator,
        "true",
        [("Bonds", "stock", 9_000), ("Total", "total", 80)],
    ),
    (analytics.highest_indicator, "true", [("Bonds", "stock", 9_000)]),
    (
        analytics.total_per_country_indicator,
        "true",
        [("Ada", "Bonds", 9_000), ("Ada", "Total", 40), ("Twin", "Total", 40)],
    ),
    (analytics.indicators_per_country, "true", [("Ada", 2), ("Twin", 1)]),
    (analytics.range_per_country, "true", [("Ada", 40, 10, 30), ("Twin", 30, 20, 10)]),
    (report.top_n_concentration, "true", [(80, 80, 100.0)]),
    (report.leading_region_share, "true", [("North", 4e-8, 50.0)]),
    (report.period_change, "true", [(2019, 2022, 40, 80, 100.0)]),
    (
        warehouse.check_primary_keys,
        "true",
        [("stage_countries", "A", 2), ("stage_debt_data", "7", 2)],
    ),
    (warehouse.check_foreign_keys, "true", [("country_code", "a", 1)]),
    (
        warehouse.check_not_null,
        "null_count > 0",
        [
            ("stage_countries", "country_name", 1, 3),
            ("stage_debt_data", "value_billions_usd", 1, 2),
        ],
    ),
    (
        warehouse.check_column_domains,
        "violation_count > 0",
        [("stage_countries", "country_code", 1), ("stage_debt_data", "year", 1)],
    ),
    (
        warehouse.check_observation_grain,
        "true",
        [("A", "S1", 2022, 2, 2, 4_000, 5_000, 7)],
    ),
    (
        release.reconcile_counterparts,
        "true",
        [("A", TOTAL, 2022, 100, 2, 90, 10), ("B", TOTAL, 2022, 25, 1, 30, -5)],
    ),
    (
        release.creditor_positions,
        "true",
        [
            ("B", 2022, 1, 60, 50.0, "A", 60, 35),
            ("X", 2022, 2, 60, 50.0, "A", 30, None),
        ],
    ),
    (
        deliveries.compare_deliveries,
        "true",
        [
            ("A", TOTAL, 2021, "added", None, 0, None, False),
            ("A", TOTAL, 2022, "unchanged", 100, 100, 0, False),
            ("B", TOTAL, 2022, "changed", 25, 9, -16, True),
            ("C", TOTAL, 2022, "not_delivered", 1, None, None, False),
        ],
    ),
    (
        research.rank_history,
        "year = 2022",
        [
            ("A", 2022, 40, 1, 50.0, "Low Debt", None),
            ("B", 2022, 20, 2, 25.0, "Low Debt", -1),
        ]
        + [("C", 2022, 20, 2, 25.0, "Low Debt", None)],
    ),
    (
        research.series_coverage,
        "years_missing > 0",
        [("A", TOTAL, 2019, 2022, 2, 2, 2), ("B", TOTAL, 2019, 2022, 3, 1, 1)],
    ),
    (
        research.fill_series_gaps,
        "is_filled",
        [
            ("A", TOTAL, 2020, 20, True),
            ("A", TOTAL, 2021, 30, True),
            ("B", TOTAL, 2020, Decimal("27.5"), True),
        ],
    ),
    (
        research.pivot_years_wide,
        "country_code = 'B'",
        [("B", "Twin", TOTAL, "Total", *[None] * 9, 30, None, 25, 20)],
    ),
    (
        research.region_income_rollup,
        "year = 2022 AND region = 'All'",
        [
            (2022, "income", "All", "Low", 60, 2),
            (2022, "income", "All", "Unknown", 20, 1),
            (2022, "total", "All", "All", 80, 3),
        ],
    ),
    (
        research.debt_growth_sources,
        "region = 'South'",
        [
            (2020, "South", 30, 0, 0, 30, 0),
            (2021, "South", 0, 0, 25, 0, 25),
            (2022, "South", 25, -5, 0, 0, 20),
        ],
    ),
    (
        revisions.revision_history,
        "revision_id <= 2",
        [
            (2, "A", TOTAL, 2022, 1, 45, None, make_timestamp(1), make_timestamp(2)),
            (1, "A", TOTAL, 2022, 2, 50, 5, make_timestamp(2), None),
        ],
    ),
    (
        revisions.debt_vintages,
        "true",
        [(2022, date(2024, 1, 31), 1, 10, 90), (2022, date(2024, 2, 29), 1, -20, 70)],
    ),
    (revisions.revisions_in_thousands, "true", [(4, "A", "S1", 2022, 9, 2022, 9_000)]),
]


@pytest.mark.parametrize(
    ("query", "condition", "expected"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_query_returns_expected_rows(spark, folder, query, condition, expected):
    assert_same_rows(query(spark, folder).filter(condition), expected)


def test_queries_accept_year_parameter(spark, folder):
    assert collect_rows(analytics.country_shares(spark, folder, 2019)) == [
        ("Twin", 30, 75),
        ("Ada", 10, 25),
    ]
    assert collect_rows(report.leading_region_share(spark, folder, 2019)) == [
        ("South", 3e-8, 75.0)
    ]
    assert [row.value for row in report.key_metrics(spark, folder, 2021).collect()][
        ::5
    ] == ["2021", "Twin"]
    assert report.report_insights(spark, folder, 1999).first()[:3] == (
        1,
        "1999",
        "$0.00B",
    )


def test_interpolated_amounts_are_rounded_once_half_away_from_zero(spark, tmp_path):
    facts = [
        ("half", 0, 2000),
        ("half", "-0.0001", 2002),
        ("long", 0, 1000),
        ("long", "0.0001", 1999),
    ]
    data_dir = write_tables(
        tmp_path,
        debt_data=[make_fact_row(debt_id, *row) for debt_id, row in enumerate(facts)],
    )
    amounts_by_year = {
        row.year: row.debt_value_usd
        for row in research.fill_series_gaps(spark, data_dir).collect()
    }
    assert len(amounts_by_year) == 1_003
    assert [amounts_by_year[year] for year in (1499, 1500, 2001)] == [
        0,
        Decimal("0.0001"),
        Decimal("-0.0001"),
    ]


def test_findings_match_published_totals(spark):
    """Check findings against published external debt totals, distributed across synthetic countries.

    The totals cover the world in 2010 and 2022, the leading region and the top ten countries.
    """
    total = Decimal("8682571533789.5")
    top_region = Decimal("3496643977618.4")
    top_ten = Decimal("5969340000000")
    amounts = [
        top_region,
        *[(top_ten - top_region) / 9] * 9,
        *[(total - top_ten) / 20] * 20,
    ]
    facts = [
        make_fact_row(debt_id, f"C{debt_id}", amount)
        for debt_id, amount in enumerate(amounts)
    ]
    star = make_star_from_facts(
        spark,
        [*facts, make_fact_row(99, "C0", "3838121575262.1", 2010)],
        {row[1]: row[1] for row in facts},
    )
    summaries = summarize(star.long_table())
    findings = reporting.findings(
        2022, summaries.top_countries, summaries.region_totals, summaries.trend
    ).collect()
    assert [row.percent_text for row in findings[2:]] == ["68.75%", "40.27%", "126.22%"]
    assert (findings[0].money_text, findings[3].money_text) == (
        "$8,682.57B",
        "$3,496.64B",
    )
