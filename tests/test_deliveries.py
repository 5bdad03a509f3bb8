"""Tests for parsing delivered files, using Python's csv module as the reference."""

import csv
import io
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from debtlens.functions.text import NULL_MARKERS
from debtlens.operators.deliveries import parse_files
from debtlens.queries import deliveries, release_sql
from debtlens.schemas import IDENTIFIER_HEADERS
from debtlens.sources.tables import COUNTRY_META, SERIES_META
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.samples import HEADER, make_df, write_tables

IDENTIFIERS = HEADER.split(",")
YEARS = [str(year) for year in range(2010, 2023)]


def parse_export_files(data_dir):
    """Yield the ID, trimmed header and data records of each export file."""
    for file_id, content in collect_rows(
        run_sql("SELECT file_id, content FROM export_files", data_dir)
    ):
        records = [
            record
            for record in csv.reader(io.StringIO(content.decode("latin-1"), newline=""))
            if record
        ]
        yield file_id, [
            name.strip() for name in (records[0] if records else [])
        ], records[1:]


def get_cell_value(header, record, name):
    is_present = name in header and header.index(name) < len(record)
    return (
        record[header.index(name)]
        if is_present and record[header.index(name)] not in NULL_MARKERS
        else None
    )


def read_valid_records(data_dir):
    return [
        (
            file_id,
            *(get_cell_value(header, record, name) for name in IDENTIFIERS + YEARS),
        )
        for file_id, header, records in parse_export_files(data_dir)
        if set(IDENTIFIERS) <= set(header) and set(YEARS) & set(header)
        for record in records
    ]


def test_reads_records_from_valid_files(spark, any_dir):
    assert_same_rows(
        deliveries.read_export_files(spark, any_dir), read_valid_records(any_dir)
    )


def test_cleaned_deliveries_match_cleaned_release(spark, medium_dir, tmp_path):
    column_names = [*IDENTIFIER_HEADERS.values(), *(f"y{year}" for year in YEARS)]
    metadata = {
        name: run_sql(f"SELECT * FROM {name}", medium_dir).to_pylist()
        for name in (COUNTRY_META, SERIES_META)
    }
    wide_rows = [
        dict(zip(column_names, record[1:])) for record in read_valid_records(medium_dir)
    ]
    release_dir = write_tables(tmp_path, debt_wide=wide_rows, **metadata)
    assert_matches_sql(
        deliveries.clean_delivered_files(spark, medium_dir),
        release_sql.CLEAN_DEBT_PANEL,
        release_dir,
    )


def test_header_validation(spark, any_dir):
    expected = []
    for file_id, header, _ in parse_export_files(any_dir):
        years = [int(year) for year in YEARS if year in header]
        missing_columns = ", ".join(name for name in IDENTIFIERS if name not in header)
        status = (
            "no_years" if not years else "missing_columns" if missing_columns else "ok"
        )
        expected.append(
            (
                file_id,
                status,
                missing_columns,
                len(years),
                min(years, default=None),
                max(years, default=None),
            )
        )
    assert_same_rows(deliveries.validate_export_headers(spark, any_dir), expected)


def test_converts_headers_to_snake_case_and_flags_collisions(spark, any_dir):
    expected = []
    for file_id, header, _ in parse_export_files(any_dir):
        names = [
            re.sub(r"[\W_]+", " ", name.lower(), flags=re.ASCII)
            .strip()
            .replace(" ", "_")
            for name in header
        ]
        expected += [
            (file_id, i + 1, header[i], name, names.count(name) > 1)
            for i, name in enumerate(names)
        ]
    assert_same_rows(deliveries.snake_case_headers(spark, any_dir), expected)


CSV_RECORDS_STRATEGY = st.lists(
    st.lists(st.text('ab,"\r\n \\$\xe9\x85', max_size=6), min_size=7, max_size=7),
    min_size=10,
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    CSV_RECORDS_STRATEGY,
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_records_round_trip(spark, records, line_terminator, quoting):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
        [[*IDENTIFIERS, "1999"], *records]
    )
    files_df = make_df(
        spark, "export_files", [(1, "one.csv", buffer.getvalue().encode("latin-1"))]
    )
    assert_same_rows(
        parse_files(files_df, 1999, 1999),
        [(1, *(field or None for field in record)) for record in records],
    )
