"""Test data builders. All names, amounts and data quality issues are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from debtlens import Star
from debtlens.config import TOTAL_DEBT_CODE as TOTAL
from debtlens.schemas import (
    COUNTRY_ATTRIBUTES,
    IDENTIFIERS,
    REVISIONS_SCHEMA,
    SERIES_ATTRIBUTES,
    STAR_TABLES,
)

WIDE_YEARS = [f"y{year}" for year in range(2005, 2025)]
TOTAL_DEBT_NAME = "Total debt stocks (current US$)"
HEADER = "Country Name,Country Code,Counterpart-Area Name,Counterpart-Area Code,Series Name,Series Code"


def _string_schema(*names: str) -> pa.Schema:
    return pa.schema(dict.fromkeys(names, pa.string()))


SCHEMAS = {
    "debt_wide": _string_schema(*IDENTIFIERS, *WIDE_YEARS),
    "country_meta": _string_schema("code", *COUNTRY_ATTRIBUTES),
    "series_meta": _string_schema("code", *SERIES_ATTRIBUTES),
    "export_files": pa.schema(
        {"file_id": pa.int64(), "file_name": pa.string(), "content": pa.binary()}
    ),
    "debt_revisions": to_arrow_schema(REVISIONS_SCHEMA),
    **{table.name: to_arrow_schema(table.schema) for table in STAR_TABLES},
    **{table.staged_name: _string_schema(*table.names) for table in STAR_TABLES},
}


def _to_arrow_table(schema: pa.Schema, rows: Sequence) -> pa.Table:
    """Build an Arrow table from dicts or tuples, filling omitted columns with nulls."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, table_or_ddl: str, rows: Sequence) -> DataFrame:
    """Create a DataFrame using the schema of a known table or a DDL schema string."""
    schema = SCHEMAS.get(table_or_ddl) or to_arrow_schema(
        StructType.fromDDL(table_or_ddl)
    )
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def add_file(data_dir: Path, table_name: str, rows: Sequence) -> None:
    """Append one Parquet part file to a table."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(SCHEMAS[table_name], rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet",
    )


def write_tables(data_dir: Path, **tables: Sequence) -> str:
    """Write each table as up to three Parquet part files and return the data directory."""
    for table_name, rows in tables.items():
        for part in range(3 if len(rows) >= 3 else 1):
            add_file(data_dir, table_name, rows[part::3] if len(rows) >= 3 else rows)
    return str(data_dir)


def make_wide_row(
    country_code: str | None = "AAA", series: str | None = TOTAL, **cells: str | None
) -> dict:
    identifiers = (
        f"Land {country_code}",
        country_code,
        "All creditors",
        "WLD",
        TOTAL_DEBT_NAME,
        series,
    )
    return dict(zip(IDENTIFIERS, identifiers)) | cells


def make_fact_row(
    debt_id: int, country: str, amount, year: int = 2022, indicator: str = TOTAL
) -> tuple:
    amount_usd = Decimal(str(amount)).quantize(Decimal("1e-4"))
    return (
        debt_id,
        country,
        indicator,
        year,
        amount_usd,
        amount_usd.scaleb(-9).quantize(Decimal("1e-8"), ROUND_HALF_UP),
    )


def make_revision_row(
    revision_id: int,
    country: str,
    amount,
    hour: float = 0,
    delay: timedelta = timedelta(0),
    year: int = 2022,
    indicator: str = TOTAL,
) -> tuple:
    event_time = datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hour)
    return (
        revision_id,
        country,
        indicator,
        year,
        None if amount is None else Decimal(str(amount)),
        event_time,
        event_time + delay,
    )


def make_star_from_facts(
    spark: SparkSession,
    facts: Sequence[tuple],
    regions: dict[str, str | None] | None = None,
) -> Star:
    """Build a star schema from fact rows, using each code as its name in the dimension tables."""
    countries = [
        (code, code, None, (regions or {}).get(code, "North"))
        for code in {row[1] for row in facts}
    ]
    indicators = [
        (code, code, "total" if code == TOTAL else "other")
        for code in {row[2] for row in facts}
    ]
    tables = {"countries": countries, "indicators": indicators, "debt_data": facts}
    return Star(*(make_df(spark, name, rows) for name, rows in tables.items()))


def make_star_from_amounts(spark: SparkSession, *amounts) -> Star:
    """Build a star schema with the amounts as reporting-year total debt for countries A, B, C and so on."""
    return make_star_from_facts(
        spark,
        [
            make_fact_row(index, chr(ord("A") + index), amount)
            for index, amount in enumerate(amounts)
        ],
    )


def generate_edge_case_tables() -> dict[str, list]:
    """Generate all tables with ties, nulls, duplicates, unknown codes and skewed keys holding a third of the rows."""
    rng = random.Random(7)
    return {
        **_generate_release_tables(rng),
        **_generate_star_tables(rng),
        **_generate_staging_tables(rng),
        "export_files": _generate_edge_case_files(),
    }


def _generate_release_tables(rng: random.Random) -> dict[str, list]:
    cells = [
        None,
        "",
        "..",
        "NA",
        " NA ",
        "inf",
        "1,000",
        "15d",
        "1e25",
        "1e20",
        "0",
        "-5",
        "+17.5",
        ".5",
        "5.",
        "007",
    ]
    cells += [
        "2.5305E+12",
        "1e-7",
        "0.00005",
        "-0.00005",
        "\xa012\t",
        "\x1c3\u3000",
        "\x014",
        "\u0663",
        "1",
        "1.0",
    ]
    cells += [
        "99999999999999999999.9999",
        "99999999999999999999.99995",
        "4.9999",
        "1 2",
        "1e",
        "-",
        ".",
    ]
    country_names = [
        "Ada",
        "ada",
        " Ada ",
        "\xc9ole",
        "Zed",
        "\U0001f30d",
        "\uff5a",
        None,
        "NA",
        " ",
        "Bo",
        "Cy",
    ]
    country_codes = [
        "AAA",
        "AAA",
        "AAA",
        " BBB",
        "CCC",
        "DDD",
        "EEE",
        "FFF",
        "GGG",
        "aaa",
        None,
        " ",
        "NA",
    ]
    series = [
        (TOTAL_DEBT_NAME, TOTAL),
        (TOTAL_DEBT_NAME.upper(), TOTAL),
        ("Debt service on debt stock (current US$)", "S1"),
        ("Net transfers, bonds (current US$)", "S2 "),
        ("Net transfers, bonds (current US$)", "S3"),
        ("Commercial ban\u212as (current US$)", None),
        ("Bond\u017f (current US$)", "S4"),
        ("Debt (% of income)", "S5"),
        (None, "S6"),
        ("N/A", "S7"),
    ]
    wide_rows = [{}, {}, {"country_name": "Last updated: never"}]
    for _ in range(400):
        series_name, series_code = rng.choice(series)
        counterpart = rng.choice(
            ["WLD", "WLD", "WLD", " WLD\n", "wld", "X01", "x01", "X02", None, ""]
        )
        row = [
            rng.choice(country_names),
            rng.choice(country_codes),
            rng.choice(["All", None]),
            counterpart,
            series_name,
            series_code,
        ]
        wide_rows.append(
            (
                *row,
                *(
                    rng.choice(cells) if rng.random() < 0.4 else None
                    for _ in WIDE_YEARS
                ),
            )
        )
    wide_rows += rng.sample(wide_rows, 30) + [make_wide_row(y2022="9")] * 300
    wide_rows += [make_wide_row(y2009=str(i), y2022="9") for i in range(200)]
    wide_rows += [
        make_wide_row(f"K{i + offset:02}", country_name=f"Heir {i}")
        for i in range(40)
        for offset in (0, 1)
    ]
    country_meta = [
        ("AAA", "North", "Band 1", None, "Coin", "A"),
        ("BBB ", "South", None, "Soft", "NA", "B"),
        ("BBB", "North", "Band 2", "Soft", " NA ", "B"),
        ("BBB", None, "Band 3"),
        *[("CCC", "  ", "Band 1")] * 2,
        ("DDD", "n/a", "Band 1"),
        ("EEE", None),
        ("GGG", "Amber Coast & Isles"),
        (None, "North"),
        ("\t", "Blank"),
        ("ZZZ", "North"),
    ]
    series_meta = [(TOTAL, "Stocks", "Staff", 'A "full",\ntotal'), ("S2", None, "B")]
    series_meta += [(" S2", "Flows", "A"), (None, "X")]
    return {
        "debt_wide": wide_rows,
        "country_meta": country_meta,
        "series_meta": series_meta,
    }


def _generate_star_tables(rng: random.Random) -> dict[str, list]:
    country_names = [
        "Twin",
        "Twin",
        "twin",
        ' "Quoted", Rep. ',
        "Two\nlines",
        "Back\\slash\\",
    ]
    country_names += ["\xc9ole", "\U0001f30d", "\uff5a"]
    country_names += [
        "Carriage\r\nreturn",
        "NA",
        "#Hash",
        *(f"Land {i}" for i in range(28)),
    ]
    regions = [
        "Amber Coast & Isles",
        "North",
        "north",
        None,
        "",
        "Unknown",
        "All",
        " ",
        'A, "b"',
    ]
    countries = [
        (
            f"C{index:02}",
            name,
            rng.choice([None, "", name]),
            regions[index % 9],
            rng.choice([None, "", "Band 1"]),
        )
        for index, name in enumerate(country_names)
    ]
    indicators = [
        (TOTAL, "Total", "total_external_debt_stock"),
        (f"{TOTAL}.X", "Nearly total", "debt_stock"),
    ]
    indicators += [
        ("S1", "Stock", "debt_stock"),
        ("S2", "Stock", "debt_stock"),
        ("S3", "Stock", None),
    ]
    indicators += [
        ("S4", "Odd", "All"),
        ("S5", "Blank", ""),
        *((f"F{n}", f"Flow {n}", "net_flow") for n in range(12)),
    ]
    country_codes = [row[0] for row in countries] + ["NOBODY"]
    indicator_codes = [row[0] for row in indicators] + [TOTAL] * 6 + ["NOTHING"]
    amounts = [
        0,
        0,
        -(10**9),
        10**9,
        10**9,
        10**10,
        10**11,
        10**11,
        125_000_000,
        2_675_000_000,
        "-0.0001",
        -4_000_000,
    ]

    def generate_amount():
        return (
            rng.choice(amounts)
            if rng.random() < 0.6
            else Decimal(rng.randrange(10**15)).scaleb(-4)
        )

    def generate_observation_key() -> dict:
        year = rng.choice([2009, 2010, 2011, 2015, 2020, 2021, 2022, 2022, 2022, 2023])
        return {
            "country": rng.choice(country_codes),
            "year": year,
            "indicator": rng.choice(indicator_codes),
        }

    ids = rng.sample(range(-100, 10_000), 3_602)
    facts = [
        make_fact_row(ids.pop(), amount=generate_amount(), **generate_observation_key())
        for _ in range(2_400)
    ]
    facts += [
        make_fact_row(ids.pop(), "C00", rng.choice([10**9, generate_amount()]))
        for _ in range(1_200)
    ]
    facts += [
        make_fact_row(ids.pop(), "C03", "9876543210987.6543"),
        make_fact_row(ids.pop(), "C04", "9876543210987.6543"),
    ]

    delays = [
        timedelta(0),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(days=45),
    ]
    revisions = [
        make_revision_row(
            revision_id,
            amount=rng.choice([None, generate_amount(), generate_amount()]),
            hour=rng.randrange(0, 96, 6),
            delay=rng.choice(delays),
            **({"country": "C01"} if revision_id % 3 else generate_observation_key()),
        )
        for revision_id in range(1_650)
    ]
    revisions += rng.sample(revisions, 50) + revisions[:1] * 800
    rng.shuffle(revisions)
    countries.append(("IDLE", "No facts", None, "Nowhere"))
    indicators.append(("IDLE", "No facts", "unused"))
    return {
        "countries": countries,
        "indicators": indicators,
        "debt_data": facts,
        "debt_revisions": revisions,
    }


def _generate_staging_tables(rng: random.Random) -> dict[str, list]:
    countries = [
        ("AAA", "A"),
        ("BBB", "B"),
        ("BBB", "Other"),
        ("CCC", "C"),
        ("CCC", None),
        (None, "X"),
        (None, "Y"),
    ]
    countries += [("\U0001f30d" * 6, "Six"), ("SEVEN77", "Long"), ("DDD", "d" * 160)]
    countries += [("EEE", "e" * 160 + " "), ("", "")]
    indicators = [
        ("S1", "One", None, None, None, "x" * 999),
        ("S2", "Two"),
        ("S2", "Two"),
        ("S3", "Three", "m" * 81),
    ]
    edge_cases_by_column = [
        [
            None,
            "007",
            " 7 ",
            "+7",
            "8.0",
            "7-b",
            "",
            "\t9",
            "9223372036854775807",
            "9223372036854775808",
            "-0",
        ],
        [None, "aaa", "AAA ", "BBB", "CCC", "EEE", "SEVEN77", "", "DDD"],
        [None, "S2", "S3", "S9", "s" * 51],
        [None, " 2020", "32767", "32768", "-32768", "2019.5", "FY2019", "", "\u0662"],
        [
            None,
            "1e+20",
            "99999999999999999999.99995",
            "7.0218397458999995",
            "-0.00005",
            " 5 ",
            "nan",
            "",
            "1,250.5",
        ],
        [
            None,
            "1000000000000.0",
            "999999999999.999999994",
            "1.5e-07",
            "inf",
            "0,75",
            "\xa01",
        ],
    ]
    facts = []
    for i in range(600):
        valid_row = [
            "5" if i % 3 == 0 else str(i),
            "AAA",
            "S1",
            str(2020 + i % 2),
            f"{i}.5",
            "0.1",
        ]
        facts.append(
            [
                rng.choice(edge_cases) if rng.random() < 0.12 else value
                for value, edge_cases in zip(valid_row, edge_cases_by_column)
            ]
        )
    return {
        "stage_countries": countries,
        "stage_indicators": indicators,
        "stage_debt_data": facts,
    }


def _generate_edge_case_files() -> list[tuple]:
    long_field = 'long, ""field"" ' * 8_000
    csv_texts = [
        "",
        "\n\r\n",
        f"{HEADER},2010",
        f'\r\n\n{HEADER},2010,2022\r\n"\xc9ole, ""Rep.""",AAA,,WLD,"Two\r\n\r\nlines",S1, 1 ,"NA"\r\n\r\n,,,\r\nFooter',
        f'2022,"Foot-\nNote",foot note,,R\xe9vision (no.),\xa02010\t,2022,{HEADER}\n'
        '1,a,b,c,d,2,3,N\\,"C\\",x,y,z,s,extra\n',
        f'{HEADER},2015\n""\n \n5" pipe,"",""""," NA",n/a,"""a""",$1\n',
        f"{HEADER},2009,2023\na,b,c,d,e,f,1,2\n",
        "country name,Country Code,Series Name,2011,2013\na,b,c,1,2\n",
        f'{HEADER},2020\n"{long_field}",b\n' + "a,b,c,d,e,f,1\n" * 3_000,
    ]
    return [
        (file_id, f"file_{file_id}.csv", text.encode("latin-1"))
        for file_id, text in enumerate(csv_texts)
    ]
