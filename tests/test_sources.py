"""Tests for CSV I/O, table partitioning and intermediate table storage."""

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from debtlens.queries import warehouse
from debtlens.schemas import ID, TEXT, schema_of
from debtlens.session import session_settings
from debtlens.sources import files, processed, storage
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import TOTAL, make_fact_row, make_df, write_tables

CSV_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    "a,b",
    '"',
    'a""b',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
]
CSV_EDGE_CASE_STRINGS += ["\\", '\\"', "#", "NA", "\xe9\u4e2d", "\uffff"]


def test_standardize_column_names():
    headers = [
        " Country Name\t",
        "\xa02010 ",
        "Year 2011",
        "Foot-Note",
        "foot note",
        "%",
    ]
    assert files.standardize_column_names(headers) == [
        "country_name",
        "y2010",
        "year_2011",
        "foot_note",
        "foot_note__5",
        "__6",
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("note", ["one line", "two\nlines"])
def test_read_raw_csv_decodes_latin_1_and_detects_multiline_fields(
    spark, tmp_path, line_end, note
):
    path = tmp_path / "raw.csv"
    lines = [
        '\xa0Code ,"Short, Name",2010',
        f'A,"C\xf4te ""d\'Or""\\"," {note} "',
        "",
        "Footer",
    ]
    path.write_bytes(line_end.join(lines).encode("latin-1"))
    df = files.read_raw_csv(spark, str(path))
    assert df.columns == ["code", "short_name", "y2010"]
    assert collect_rows(df) == [
        ("A", 'C\xf4te "d\'Or"\\', f" {note} "),
        ("Footer", None, None),
    ]
    assert files.group_files(spark, str(path)) == [([str(path)], "\n" in note)]


def test_read_raw_csv_resolves_headers_per_file(spark, tmp_path):
    file_contents = {
        "a.csv": "Code,2010,2011\nA,1,2\n",
        "b [1] 5%.csv": "\n2011,2010,Code\n4,3,B\n",
        "c.csv": "",
    }
    file_contents |= {
        "d.csv": '"Foot\nNote",2010,Code\nx,5,D\n',
        "e.csv": '"Foot\nNote",Code,2011\ny,E,6\n',
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    df = files.read_raw_csv(spark, str(tmp_path)).select("code", "y2010", "y2011")
    assert_same_rows(
        df, [("A", "1", "2"), ("B", "3", "4"), ("D", "5", None), ("E", None, "6")]
    )


def test_csv_files_are_split_unless_multiline(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        'id,name\n0,5" pipe\n1,"a ""b"", c"\n' + "2,plain\n" * 20_000
    )
    (tmp_path / "small.csv").write_text('id,name\n3,"two\nlines"\n')
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        raw_df = files.read_raw_csv(spark, str(tmp_path))
        for df in (raw_df, files.read_csv(spark, str(tmp_path), raw_df.schema)):
            assert df.select(F.spark_partition_id()).distinct().count() >= 10
            expected_counts = [
                ('5" pipe', 1),
                ('a "b", c', 1),
                ("plain", 20_000),
                ("two\nlines", 1),
            ]
            assert_same_rows(df.groupBy("name").count(), expected_counts)


def test_long_table_export_is_splittable(spark, small_dir, tmp_path):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        long_df = warehouse.export_long_table(spark, small_dir, str(tmp_path))
        assert long_df.select(F.spark_partition_id()).distinct().count() > 5 * len(
            long_df.inputFiles()
        )


@pytest.mark.parametrize("text", [None, "", ' a, "b" ', "a\nb", "a\rb", "a\r\nb"])
def test_export_runs_multiline_scan_only_if_data_has_line_breaks(
    spark, tmp_path, executed_plans, text
):
    facts = [
        make_fact_row(1, "A", 5),
        make_fact_row(2, "A", 5),
        make_fact_row(3, "B", 7),
        make_fact_row(4, "UNKNOWN", 9),
    ]
    countries = [("A", "Land", None, text), ("B", "Isle"), ("UNUSED", "two\nlines")]
    data_dir = write_tables(
        tmp_path, debt_data=facts, countries=countries, indicators=[(TOTAL, "Debt")]
    )
    long_df = warehouse.export_long_table(spark, data_dir, str(tmp_path / "export"))
    assert_same_rows(
        long_df.select("debt_id", "region"),
        [(1, text or None), (2, text or None), (3, None)],
    )
    assert any("Scan text" in plan for plan in executed_plans) == bool(
        {"\n", "\r"} & set(text or "")
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_write_csv_formats_decimals_without_scientific_notation(spark, tmp_path, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = make_df(
            spark, "billions decimal(20, 8)", [(Decimal(0),), (Decimal("1e-8"),)]
        )
        files.write_csv(df.coalesce(1), str(tmp_path))
    assert [part.read_text() for part in tmp_path.glob("part-*")] == [
        "billions\n0.00000000\n0.00000001\n"
    ]


def test_duplicate_headers_are_suffixed_after_first_occurrence(spark, tmp_path):
    (tmp_path / "raw.csv").write_text("\n2010,2010,\n1,2,3\n")
    (row,) = files.read_raw_csv(spark, str(tmp_path / "raw.csv")).collect()
    assert row.asDict() == {"y2010": "1", "y2010__2": "2", "__3": "3"}


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    rows = [
        (first, index, last)
        for index, first in enumerate(CSV_EDGE_CASE_STRINGS)
        for last in CSV_EDGE_CASE_STRINGS
    ]
    df = make_df(spark, "first string, number bigint, last string", rows)
    files.write_csv(df, str(tmp_path / "table.csv"))
    assert_same_rows(
        files.read_csv(spark, str(tmp_path / "table.csv"), df.schema), rows
    )


@pytest.mark.parametrize("content", ["name,id\n1,2\n", "id,name\nseven,b\n"])
def test_read_csv_raises_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "table.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.read_csv(
            spark, str(tmp_path / "table.csv"), schema_of(id=ID, name=TEXT)
        ).collect()


def test_export_overwrites_previous_output(spark, small_dir, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="debt_cleaned_long.csv"):
        processed.read_long_table(spark, str(tmp_path))
    warehouse.export_long_table(spark, odd_dir, str(tmp_path))
    second_export_df = warehouse.export_long_table(spark, small_dir, str(tmp_path))
    assert (
        second_export_df.count()
        == pq.read_metadata(Path(small_dir) / "debt_data.parquet").num_rows
    )


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize(
    "job", [warehouse.write_partitioned_fact, warehouse.load_star_schema]
)
def test_fact_partitions_are_sorted_and_rerun_removes_stale_partitions(
    spark, odd_dir, small_dir, tmp_path, job
):
    job(spark, odd_dir, str(tmp_path))
    job(spark, small_dir, str(tmp_path))
    year_dirs = sorted((tmp_path / "debt_data.parquet").glob("year=*"))
    assert [year_dir.name for year_dir in year_dirs] == [
        f"year={year}" for year in range(2010, 2023)
    ]
    for year_dir in year_dirs:
        parts = map(pq.read_table, sorted(year_dir.glob("part*")))
        keys = [
            key
            for part in parts
            for key in collect_rows(part.select(["indicator_code", "country_code"]))
        ]
        assert keys == sorted(keys)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_intermediate_table_scope_removes_only_its_own_tables(spark):
    def input_files_exist(df):
        return all(storage.exists(spark, path) for path in df.inputFiles())

    before_df = storage.materialize(spark.range(1))
    with storage.IntermediateTableScope(spark) as outer_scope:
        with storage.IntermediateTableScope(spark) as inner_scope:
            inner_df = storage.materialize(before_df.union(before_df))
        outer_df = storage.materialize(inner_df)
    after_df = storage.materialize(outer_df)
    tables = [before_df, inner_df, outer_df, after_df]

    assert all(map(input_files_exist, tables))
    inner_scope.remove()
    assert list(map(input_files_exist, tables)) == [True, False, True, True]
    outer_scope.remove()
    assert list(map(input_files_exist, tables)) == [True, False, False, True]
    assert after_df.count() == 2
