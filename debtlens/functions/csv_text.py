"""Column expressions for parsing CSV text.

``from_csv`` requires a fixed schema and one record per row. These expressions handle files
that each have their own header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def split_records(text: Column | str) -> Column:
    """Split CSV text into records, skipping empty lines. Quoted fields may contain line breaks."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def extract_first_record(text: Column | str) -> Column:
    """Return the first CSV record, or null if there is none."""
    return F.regexp_substr(text, F.lit(_RECORD_PATTERN))


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a record's first line ends in an unclosed quoted field. Quotes in unquoted fields are ignored."""
    return line.contains('"') & line.rlike(
        rf'\A(?:(?!"{_QUOTED_CONTENT_PATTERN}\z){_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
    )


def split_fields(record: Column | str) -> Column:
    """Split a record into fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )


def unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unquoted = F.regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
