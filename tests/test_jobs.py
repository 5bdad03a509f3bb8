"""End-to-end tests for the batch jobs: outputs, idempotency and compatibility between stages."""

import csv
import json
import os
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from debtlens import cli
from debtlens.plans.analytics_suite import run_suite_on_database
from debtlens.plans.release import ROW_AUDIT_FILE
from debtlens.plans.star_load import load_star
from debtlens.queries import (
    analytics,
    analytics_sql,
    release,
    release_sql,
    report,
    warehouse_sql,
)
from debtlens.queries.warehouse import query_loaded_database
from debtlens.sources import processed, tables, warehouse
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.samples import HEADER, make_fact_row, write_tables


def read_json_output(output_dir):
    (part_file,) = (Path(output_dir) / "data_quality_summary.json").glob("part-*")
    return json.loads(part_file.read_text())


@pytest.fixture(scope="module")
def raw_csv_dir(small_dir, tmp_path_factory):
    """Write the small release in the publisher's format: Latin-1 CSV with padded headers."""
    output_dir = tmp_path_factory.mktemp("raw")
    for name in tables.RELEASE_TABLES:
        table = pq.read_table(Path(small_dir) / f"{name}.parquet")
        headers = [
            f" {column.removeprefix('y').replace('_', ' ').title()}\xa0"
            for column in table.column_names
        ]
        with open(
            output_dir / f"{name}.csv", "w", encoding="latin-1", newline=""
        ) as file:
            csv.writer(file).writerows([headers, *collect_rows(table)])
    return str(output_dir)


@pytest.fixture(scope="module")
def processed_dir(spark, odd_dir, raw_csv_dir, tmp_path_factory):
    """Process the CSV release into a directory that already contains another release's output."""
    output_dir = str(tmp_path_factory.mktemp("processed"))
    release.process_debt_release(spark, odd_dir, output_dir)
    cli.main(["process", raw_csv_dir, output_dir])
    return output_dir


def test_csv_and_parquet_inputs_produce_same_tables(spark, small_dir, processed_dir):
    star = tables.read_star(spark, processed_dir)
    assert_matches_sql(
        processed.read_long_table(spark, processed_dir),
        release_sql.BUILD_LONG_TABLE,
        small_dir,
    )
    assert_matches_sql(star.facts, release_sql.BUILD_FACT_TABLE, small_dir)
    assert_matches_sql(
        star.countries, release_sql.BUILD_COUNTRY_DIMENSION, small_dir, ["country_name"]
    )
    assert_matches_sql(
        star.indicators,
        release_sql.BUILD_INDICATOR_DIMENSION,
        small_dir,
        ["indicator_name"],
    )
    assert_matches_sql(
        processed.read_profile(spark, processed_dir),
        release_sql.QUALITY_PROFILE,
        small_dir,
    )


def test_quality_document_lists_generated_files(processed_dir):
    document = read_json_output(processed_dir)
    assert list(document) == processed.QUALITY_DOCUMENT_SCHEMA.names
    assert sorted(document["generated_files"]) == sorted(
        path.name for path in Path(processed_dir).glob("*.csv")
    )
    assert document["raw_shape"][1] == document["filtered_wide_shape"][1] == 26
    assert document["summary"]["row_count"] == document["cleaned_rows"]


def test_downstream_jobs_consume_processed_release(
    spark, processed_dir, tmp_path, capsys
):
    summary = read_json_output(processed_dir)["summary"]
    cli.main(
        ["load", processed_dir, str(tmp_path / "star"), "--database", "from_release"]
    )
    cli.main(["analyse", str(tmp_path / "star"), str(tmp_path / "answers")])
    cli.main(["dashboard", processed_dir, str(tmp_path / "dashboard")])
    cli.main(["report", processed_dir, str(tmp_path / "report")])

    def read_output(path):
        return spark.read.parquet(str(tmp_path / f"{path}.parquet"))

    loaded_count = warehouse.read_catalog_star(spark, "from_release").facts.count()
    assert (
        loaded_count + read_output("star/refused/debt_data").count()
        == summary["row_count"]
    )
    assert read_output("answers/star_row_counts").first().total_records == loaded_count
    assert (
        read_output("answers/highest_countries").first().country_name
        == summary["top_country"]
    )
    default_kpis = (
        read_output("dashboard/kpis")
        .filter("year = 2022 AND region = 'All' AND measure_type = 'All'")
        .first()
    )
    assert (
        float(default_kpis.total_external_debt_usd)
        == summary["total_external_debt_usd"]
    )
    assert f"The largest debtor was {summary['top_country']}" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("header", "message"),
    [
        ("", "no year column"),
        (f"{HEADER},1999", "no year column"),
        ("Country Name,1999", "no year column"),
        ("Country Name,2010", "series_code"),
    ],
)
def test_invalid_header_fails_before_writing_output(tmp_path, header, message):
    for name, text in {
        "data": header,
        "lands": "Code,Region",
        "series": "Code",
    }.items():
        (tmp_path / f"{name}.csv").write_text(f"{text}\n")
    with pytest.raises(SystemExit, match=message):
        cli.main(
            [
                "process",
                str(tmp_path),
                str(tmp_path / "out"),
                "--names",
                "data",
                "lands",
                "series",
            ]
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.usefixtures("spark")
def test_year_range_and_reporting_year_are_configurable(small_dir, tmp_path, capsys):
    cli.main(
        [
            "process",
            small_dir,
            str(tmp_path),
            "--start-year",
            "2000",
            "--end-year",
            "2007",
            "--year",
            "2006",
        ]
    )
    document = read_json_output(tmp_path)
    assert (
        document["year_start"],
        document["year_end"],
        document["summary"]["main_year"],
    ) == ("2005", "2007", 2006)
    assert "indicator_totals_2006.csv" in document["generated_files"]
    assert (
        f"{document['cleaned_rows']:,} rows for {document['countries']} countries"
        in capsys.readouterr().out
    )


def test_audit_writes_dropped_rows(spark, odd_dir, tmp_path):
    cli.main(["audit", odd_dir, str(tmp_path)])
    audit_df = spark.read.parquet(str(tmp_path / ROW_AUDIT_FILE))
    wide_df = tables.read_raw(spark, odd_dir)
    assert audit_df.agg(F.sum("row_count")).first()[0] == wide_df.count()
    deduplicated_df = audit_df.filter("outcome != 'duplicate'").select(*wide_df.columns)
    assert_matches_sql(deduplicated_df, release_sql.CLEAN_WIDE_ROWS, odd_dir)


def test_load_writes_rejected_rows_and_overwrites_existing_files(
    spark, small_dir, odd_dir, tmp_path
):
    output_dir = str(tmp_path / "a star's folder")
    load_star(tables.read_staged(spark, small_dir), output_dir, "first")
    for _ in range(2):
        counts_df = load_star(tables.read_staged(spark, odd_dir), output_dir, "second")
        assert_matches_sql(counts_df, warehouse_sql.LOAD_STAR_SCHEMA, odd_dir)

    star = warehouse.read_catalog_star(spark, "second")
    assert dict(star.facts.dtypes)["year"] == "smallint"
    assert star.facts.count() == star.long_table().select("debt_id").distinct().count()
    rejected_df = spark.read.parquet(f"{output_dir}/refused/debt_data.parquet")
    expected_df = counts_df.filter(
        "table_name = 'debt_data' AND outcome != 'loaded'"
    ).select("outcome", "row_count")
    assert expected_df.count() == 4
    assert_same_rows(rejected_df.groupBy("outcome").count(), collect_rows(expected_df))


def test_load_to_relative_path_is_readable_by_path_and_view(spark, small_dir, tmp_path):
    relative_dir = os.path.relpath(tmp_path / "star")
    load_star(tables.read_staged(spark, small_dir), relative_dir, "relative")
    rows_from_path = collect_rows(
        analytics.top_countries_view(spark, str(tmp_path / "star"))
    )
    assert len(rows_from_path) == 10
    assert (
        collect_rows(spark.table("relative.v_top_10_countries_external_debt_2022"))
        == rows_from_path
    )


def test_analytics_suite_writes_all_results_and_overwrites_previous_run(
    spark, small_dir, odd_dir, tmp_path
):
    analytics.run_analytics_suite(spark, small_dir, str(tmp_path))
    row_counts = dict(
        collect_rows(analytics.run_analytics_suite(spark, odd_dir, str(tmp_path)))
    )
    assert len(row_counts) == 28
    for name, count in row_counts.items():
        sql = getattr(analytics_sql, name.upper())
        assert count == run_sql(sql, odd_dir).num_rows
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / f"{name}.parquet")), sql, odd_dir
        )
    assert_matches_sql(
        spark.table("v_top_10_countries_external_debt_2022"),
        analytics_sql.TOP_COUNTRIES_VIEW,
        odd_dir,
    )


def test_analytics_suite_accepts_custom_year_and_total_code(spark, tmp_path):
    facts = [
        make_fact_row(1, "A", 5),
        make_fact_row(2, "A", 7, year=2001, indicator="OTHER"),
        make_fact_row(3, "A", 9, year=2001),
    ]
    data_dir = write_tables(
        tmp_path,
        debt_data=facts,
        countries=[("A", "Land")],
        indicators=[("OTHER", "Other")],
    )
    analytics.run_analytics_suite(
        spark, data_dir, str(tmp_path / "out"), year=2001, total_code="OTHER"
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "out/total_per_country.parquet"))
    ) == [("Land", 2001, 7)]


def test_analytics_suite_queries_catalog_tables_for_any_year(
    spark, small_dir, tmp_path
):
    summary_rows = collect_rows(
        query_loaded_database(spark, small_dir, str(tmp_path / "star"), "questioned")
    )
    for name in ("countries", "indicators", "debt_data"):
        spark.table(f"questioned.{name}").write.parquet(
            str(tmp_path / f"flat/{name}.parquet")
        )
    assert len(summary_rows) == 28
    for name, row_count, control_total in summary_rows:
        result_df = spark.read.parquet(str(tmp_path / f"star/answers/{name}.parquet"))
        assert_matches_sql(
            result_df, getattr(analytics_sql, name.upper()), tmp_path / "flat"
        )
        rows = collect_rows(result_df)
        amounts = [
            value
            for row in rows
            for value in row
            if isinstance(value, Decimal) and value.as_tuple().exponent == -4
        ]
        assert (row_count, control_total) == (
            len(rows),
            sum(amounts) if amounts else None,
        )

    run_suite_on_database(spark, "questioned", str(tmp_path / "earlier"), year=2015)
    assert (
        spark.read.parquet(str(tmp_path / "earlier/global_total.parquet")).first().year
        == 2015
    )
    assert (
        spark.catalog.getTable(
            "questioned.v_top_10_countries_external_debt_2015"
        ).tableType
        == "VIEW"
    )


def test_reporting_and_profiling_preserve_other_quality_document_fields(
    spark, small_dir, tmp_path
):
    output_dir = str(tmp_path)
    report_tables_df = release.report_from_release(
        spark, small_dir, output_dir, 2012, 2020, year=2015
    )
    assert (
        report_tables_df.filter("label = 'Main reporting year'").first().value == "2015"
    )
    assert collect_rows(
        spark.read.parquet(f"{output_dir}/report/report_period.parquet")
    ) == [(2015, "2012", "2020")]
    document = read_json_output(output_dir)
    assert list(document) == processed.QUALITY_DOCUMENT_SCHEMA.names

    release.quality_profile(spark, small_dir, output_dir)
    after_profile = read_json_output(output_dir)
    assert (after_profile["year_start"], after_profile["summary"]) == (
        "2010",
        document["summary"],
    )
    report.build_debt_report(spark, small_dir, output_dir, year=2019)
    after_report = read_json_output(output_dir)
    assert after_report["summary"]["main_year"] == 2019
    assert after_report | {"summary": None} == after_profile | {"summary": None}
