"""Helpers for building small test corpora. All text in them is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import collect_rows
from tests.samples import make_df

COMMON_WORDS = ["the", "of", "and", "to", "in", "is", "that", "it"]

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "id row doc text_hash count words word kept spans gaps label place owner home size gram step limit offset length "
    "piece number sequence_id n_words n_tokens component_id unwanted_id host path rule section position conversation"
).split()


def generate_text(seed, num_words: int) -> str:
    """Generate text in which about a third of the words are stop words and the rest rarely repeat."""
    rng = random.Random(seed)

    def generate_word() -> str:
        rare_word = "".join(rng.choices("abcdeghilmnorstu", k=rng.randint(3, 9)))
        return rng.choice(COMMON_WORDS) if rng.random() < 0.35 else rare_word

    return " ".join(
        generate_word() + ("." if rng.random() < 0.08 else "") for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, prefix: str = "x") -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with null, blank and very long text, unusual whitespace, null ids, and duplicate rows and ids."""
    long_text = generate_text("long", 200_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (4, "one"),
        (5, "no\xa0break\u2003here \U0001f30d \x00 \xc9ole"),
        (-6, generate_text("a", 120)),
        *[(7, generate_text("a", 120))] * 2,
        (8, generate_text("b", 90)),
        (8, generate_text("c", 90)),
        (9, f" {generate_text('c', 90)}\n"),
        (None, generate_text("a", 120)),
        (None, None),
        (10, long_text),
        (2**62, replace_words(long_text, 100_000)),
        (11, "w" * 300_000),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("other") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang]) rows, plus extra columns that must not affect results."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string, lang string", rows)
    )


def read_input_rows(
    data_dir: str, table: str = "documents", columns: Sequence[str] = ("doc_id", "text")
) -> list[tuple]:
    return collect_rows(
        pq.read_table(Path(data_dir) / f"{table}.parquet", columns=list(columns))
    )
