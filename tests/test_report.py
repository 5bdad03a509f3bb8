"""Test the report metrics and the job that builds the report from stored summaries."""

import json

import pytest

from debtlens.operators import reporting
from debtlens.operators.summaries import summarize
from debtlens.plans.report import build_report, write_summaries
from tests.comparison import collect_rows
from tests.samples import make_star_from_amounts, make_fact_row, make_star_from_facts

BILLION = 10**9


@pytest.fixture
def star(spark):
    """Build a star schema of 12 countries owing 100 to 1,200 billion in 2022; one also owed 3,000 billion in 2010."""
    facts = [make_fact_row(i, f"C{i}", i * 100 * BILLION) for i in range(1, 13)]
    return make_star_from_facts(
        spark,
        [*facts, make_fact_row(99, "C1", 3_000 * BILLION, year=2010)],
        {"C12": "South", "C11": None},
    )


def test_findings_match_hand_calculated_values(star):
    summaries = summarize(star.long_table())
    findings_df = reporting.findings(
        2022, summaries.top_countries, summaries.region_totals, summaries.trend
    )
    assert collect_rows(findings_df.drop("finding")) == [
        (1, "2022", "$7,800.00B", None),
        (2, "C12", "$1,200.00B", None),
        (3, "top 10", None, "96.15%"),
        (4, "North", "$5,500.00B", "70.51%"),
        (5, "2010 to 2022", None, "160.00%"),
    ]


def test_report_reads_summaries_for_year_in_quality_document(spark, star, tmp_path):
    for year in (2022, 2010):
        write_summaries(summarize(star.long_table(), year), str(tmp_path))
        report = build_report(spark, str(tmp_path), str(tmp_path / "report"))
    assert (tmp_path / "indicator_totals_2022.csv").exists()
    assert collect_rows(report.tables.filter("section = 'countries'")) == [
        ("countries", 1, "C1", "North", "$3,000.00B")
    ]
    assert report.findings.count() == 5
    assert report.findings.filter("position = 1").first().subject == "2010"


def test_ties_in_stored_summaries_are_ordered_by_debt_id(spark, tmp_path):
    names = ["M", "Z", "A", "Q", "B"]
    star = make_star_from_facts(
        spark, [make_fact_row(debt_id, name, 5) for debt_id, name in enumerate(names)]
    )
    write_summaries(summarize(star.long_table()), str(tmp_path))
    tables_df = build_report(spark, str(tmp_path), str(tmp_path)).tables
    assert [
        row.label
        for row in tables_df.filter("section = 'countries'")
        .orderBy("position")
        .collect()
    ] == names


def test_quality_document_keeps_null_fields_for_empty_year(spark, tmp_path):
    write_summaries(
        summarize(make_star_from_amounts(spark, 1).long_table(), 1999), str(tmp_path)
    )
    (part_file,) = (tmp_path / "data_quality_summary.json").glob("part-*")
    summary = json.loads(part_file.read_text())["summary"]
    assert (
        summary["total_external_debt_usd"],
        summary["top_country"],
        summary["top_indicator"],
    ) == (0, None, None)


def test_report_raises_when_summaries_are_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="data_quality_summary.json"):
        build_report(spark, str(tmp_path), str(tmp_path))
