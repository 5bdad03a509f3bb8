"""Column names, types and constraints of the tables that the library reads and writes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(24, 4)
MONEY_SUM = DecimalType(34, 4)
BILLIONS = DecimalType(20, 8)
TEXT = StringType()
YEAR = ShortType()
ID = LongType()

# The USD amount column, shared by nearly every table.
VALUE = "debt_value_usd"


def schema_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def year_column(year: int) -> str:
    """Return the wide-table column name for a year."""
    return f"y{year}"


# Identifier columns of a raw export, mapped from source header to standardized column name.
IDENTIFIER_HEADERS = {
    "Country Name": "country_name",
    "Country Code": "country_code",
    "Counterpart-Area Name": "counterpart_area_name",
    "Counterpart-Area Code": "counterpart_area_code",
    "Series Name": "series_name",
    "Series Code": "series_code",
}
IDENTIFIERS = list(IDENTIFIER_HEADERS.values())

COUNTRY_ATTRIBUTES = [
    "region",
    "income_group",
    "lending_category",
    "currency_unit",
    "short_name",
]
SERIES_ATTRIBUTES = ["topic", "source", "short_definition"]

# Natural keys of a country's series and of an observation. Observation key uniqueness is not enforced.
SERIES_KEY = ["country_code", "indicator_code"]
OBSERVATION_KEY = [*SERIES_KEY, "year"]


@dataclass(frozen=True)
class ColumnSpec:
    """Definition of a star schema column and its constraints."""

    name: str
    data_type: DataType = TEXT
    max_length: int | None = None
    required: bool = False

    @property
    def sql_type(self) -> str:
        return (
            f"varchar({self.max_length})"
            if self.max_length
            else self.data_type.simpleString()
        )


@dataclass(frozen=True)
class TableSpec:
    """Definition of a star schema table. The first column is the primary key."""

    name: str
    columns: tuple[ColumnSpec, ...]
    partition_column: str | None = None

    @property
    def key(self) -> ColumnSpec:
        return self.columns[0]

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def schema(self) -> StructType:
        return schema_of(**{column.name: column.data_type for column in self.columns})

    @property
    def staged_name(self) -> str:
        return f"stage_{self.name}"

    @property
    def staged_schema(self) -> StructType:
        return schema_of(**dict.fromkeys(self.names, TEXT))


COUNTRIES = TableSpec(
    "countries",
    (
        ColumnSpec("country_code", max_length=6, required=True),
        ColumnSpec("country_name", max_length=160, required=True),
        ColumnSpec("short_name", max_length=160),
        ColumnSpec("region", max_length=120),
        ColumnSpec("income_group", max_length=80),
        ColumnSpec("lending_category", max_length=40),
        ColumnSpec("currency_unit", max_length=80),
    ),
)

INDICATORS = TableSpec(
    "indicators",
    (
        ColumnSpec("indicator_code", max_length=50, required=True),
        ColumnSpec("indicator_name", max_length=255, required=True),
        ColumnSpec("measure_type", max_length=80),
        ColumnSpec("topic", max_length=255),
        ColumnSpec("source", max_length=255),
        ColumnSpec("short_definition"),
    ),
)

FACTS = TableSpec(
    "debt_data",
    (
        ColumnSpec("debt_id", ID, required=True),
        COUNTRIES.key,
        INDICATORS.key,
        ColumnSpec("year", YEAR, required=True),
        ColumnSpec("debt_value_usd", MONEY, required=True),
        ColumnSpec("value_billions_usd", BILLIONS, required=True),
    ),
    partition_column="year",
)

STAR_TABLES = (COUNTRIES, INDICATORS, FACTS)

LONG_TABLE_SCHEMA = schema_of(
    debt_id=ID,
    country_code=TEXT,
    country_name=TEXT,
    short_name=TEXT,
    region=TEXT,
    income_group=TEXT,
    lending_category=TEXT,
    series_code=TEXT,
    series_name=TEXT,
    measure_type=TEXT,
    year=YEAR,
    debt_value_usd=MONEY,
    value_billions_usd=BILLIONS,
)

# The long table uses "series" where the star schema uses "indicator".
STAR_TO_LONG_NAMES = {"indicator_code": "series_code", "indicator_name": "series_name"}
LONG_TO_STAR_NAMES = {
    long_name: star_name for star_name, long_name in STAR_TO_LONG_NAMES.items()
}

REVISIONS_SCHEMA = schema_of(
    revision_id=ID,
    country_code=TEXT,
    indicator_code=TEXT,
    year=YEAR,
    debt_value_usd=MONEY,
    revised_at=TimestampType(),
    received_at=TimestampType(),
)
