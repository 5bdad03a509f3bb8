"""Tests for substring deduplication against a reference that indexes every sliding window."""

import random
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from debtlens.llm import queries, substring_dedup
from debtlens.llm.gather import store
from debtlens.llm.substring_dedup import remove_repeated_passages
from debtlens.llm.suffix_automaton import build_automaton, matching_statistics
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import plain
from tests.llm.corpus import (
    make_documents_df,
    read_input_rows,
    edge_case_rows,
    generate_text,
)


def assert_matches_reference(spark, rows, size, **options):
    deduplicated = remove_repeated_passages(
        make_documents_df(spark, rows), size, **options
    ).collect()
    expected = [
        (
            doc_id,
            retained_words,
            len(plain.words(text)),
            len(plain.words(text)) - len(retained_words),
        )
        for (doc_id, text), retained_words in zip(
            rows, plain.remove_duplicate_spans(rows, size)
        )
    ]
    actual = [
        (row.doc_id, plain.words(row.text), row.n_words, row.n_removed)
        for row in deduplicated
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@given(st.text("abc", max_size=40), st.text("abcd", max_size=40))
def test_matching_statistics_returns_longest_match_lengths(reference, text):
    ends = range(1, len(text) + 1)
    expected = [
        max(size for size in range(end + 1) if text[end - size : end] in reference)
        for end in ends
    ]
    assert matching_statistics(build_automaton(reference), text) == expected


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize(
    ("size", "broadcast_shards"), [(1, 0), (6, 0), (9, 5), (9, 64)]
)
def test_repetitive_random_texts_match_reference(spark, size, broadcast_shards):
    rng = random.Random(size)
    ids = rng.sample(range(99), 40)
    rows = [
        (doc_id, " ".join(rng.choices("aab", k=rng.randrange(60)))) for doc_id in ids
    ]
    assert_matches_reference(
        spark, rows, size, broadcast_shards=broadcast_shards, words_per_copy=30
    )


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize(
    "options",
    [{}, {"broadcast_shards": 0, "words_per_copy": 500}],
    ids=["broadcast", "copied"],
)
def test_passage_shared_by_all_documents_does_not_cause_skew(
    spark, monkeypatch, options
):
    tables = []
    monkeypatch.setattr(
        substring_dedup, "store", lambda df: tables.append(store(df)) or tables[-1]
    )
    assert_matches_reference(
        spark,
        [(doc_id, generate_text("shared", 50)) for doc_id in range(800)],
        50,
        **options,
    )
    matched = next(table for table in tables if "found" in table.columns).select(
        F.input_file_name().alias("task")
    )
    rows_per_task = [count for _, count in matched.groupBy("task").count().collect()]
    assert sum(rows_per_task) == 799 and max(rows_per_task) < 799 / 3


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c d"),
        (2, "x y z"),
        (3, "one\ttwo\na  b c\nd x y z three\n"),
        (4, "p q r p q r"),
        (5, "A b c"),
    ]
    rows_by_id = {
        row[0]: row[1:]
        for row in collect_rows(
            remove_repeated_passages(make_documents_df(spark, rows), 3)
        )
    }
    assert rows_by_id[3] == ("one\ttwo\nthree\n", 10, 7, [{"start": 2, "end": 9}])
    assert [rows_by_id[doc_id][0] for doc_id in (1, 4, 5)] == [
        "a b c d",
        "p q r p q r",
        "A b c",
    ]


def test_edge_case_rows(spark):
    assert_matches_reference(spark, edge_case_rows(), 50)


def test_empty_input(spark):
    assert_matches_reference(spark, [], 50)


def test_query_matches_reference(spark, medium_dir):
    docs = read_input_rows(medium_dir)
    expected = [
        (
            doc_id,
            n_words := len(plain.words(text)),
            n_words - len(retained_words),
            sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for (doc_id, text), retained_words in zip(
            docs, plain.remove_duplicate_spans(docs, 50)
        )
    ]
    assert_same_rows(queries.substring_dedup(spark, medium_dir), expected)
