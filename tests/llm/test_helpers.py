"""Tests for word splitting, lookup tables, salted joins, vector aggregation and tokenization."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from debtlens.llm.gather import store, sum_partition_vectors
from debtlens.llm.lookup import BloomFilter, KeyIndex, find_count_cutoff
from debtlens.llm.skew import salted_join
from debtlens.llm.tokens import Encoder
from debtlens.llm.words import (
    chain,
    splitmix64,
    sliding_reduce,
    split_words,
    iter_text_chunks,
)
from debtlens.session import session_settings
from tests.llm import plain
from tests.samples import make_df

FRAGMENTS = [
    *"ab'sZ1.,!#<| \n\t\r\x1c\x85\xa0\xe9\u2003\u3000\u4e2d\U0001f30d",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none()
    | st.lists(st.sampled_from([*FRAGMENTS, "\x00", "w" * 31]), max_size=30).map(
        "".join
    )
)


@given(TEXTS)
def test_split_words_and_hashes_match_regex_reference(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [word for text in texts for word in plain.words(text)]
    assert words.counts.tolist() == [len(plain.words(text)) for text in texts]
    assert (
        len(set(actual))
        == len(set(words.hashes()))
        == len(set(zip(actual, words.hashes())))
    )


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 12))
def test_sliding_reduce_aggregates_full_windows(values, window_size):
    array = np.array(values, np.uint64)
    windows = plain.sliding_windows(values, window_size)
    assert sliding_reduce(array, window_size, np.minimum).tolist() == list(
        map(min, windows)
    )
    hashes = sliding_reduce(
        splitmix64(array + np.uint64(1)), window_size, chain
    ).tolist()
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


def test_text_chunks_preserve_row_count_and_limit_size():
    batch = pa.record_batch({"text": ["x" * 400_000] * 9 + [None, ""]})
    chunks = list(iter_text_chunks([batch, batch.slice(0, 0)]))
    assert (
        sum(map(len, chunks)) == 11
        and max(chunk.nbytes for chunk in chunks) < 1_500_000
    )


@given(
    st.lists(st.integers(0, 2**64 - 1), unique=True),
    st.lists(st.integers(0, 2**64 - 1)),
)
def test_key_index_finds_exactly_the_indexed_keys(keys, probe_keys):
    positions = KeyIndex(np.array(keys, np.uint64)).find(
        np.array(keys + probe_keys, np.uint64)
    )
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + probe_keys
    ]


@pytest.mark.parametrize(("max_bytes", "most_others"), [(1 << 20, 2), (64, 20_000)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, max_bytes, most_others):
    keys_df = spark.range(2_000).select(F.xxhash64("id"))
    bloom = BloomFilter(keys_df, max_bytes)
    assert len(bloom.passing(keys_df.toArrow()[0].to_numpy().view(np.uint64))) == 2_000
    assert (
        len(bloom.passing(splitmix64(np.arange(20_000, dtype=np.uint64))))
        <= most_others
    )


def test_count_cutoff_does_not_split_ties(spark):
    counts_df = make_df(spark, "count bigint", [(9,), (5,), (5,), (1,)])
    assert [find_count_cutoff(counts_df, max_rows) for max_rows in (0, 2, 3, 4)] == [
        9,
        5,
        1,
        0,
    ]


@pytest.mark.usefixtures("cluster_like")
def test_salted_join_distributes_hot_key_without_aqe(spark):
    skewed_df = spark.range(9_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 1000) AS key"
    )
    lookup_df = store(
        skewed_df.groupBy("key").count().withColumn("twice", 2 * F.col("key"))
    )
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "30"},
    ):
        joined_rows = (
            salted_join(skewed_df, lookup_df, "key", spread_by="id")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert sorted(row.id for row in joined_rows) == list(range(9_000))
    assert all(row.twice == 2 * row.key for row in joined_rows)
    assert max(Counter(row.task for row in joined_rows).values()) < 3_000 / 3


def test_sums_vectors_across_partitions(spark):
    def count_ids(batches):
        return sum(
            (
                np.bincount(batch["id"].to_numpy() % 9_000, minlength=9_000)
                for batch in batches
            ),
            np.zeros(9_000),
        )

    assert (
        sum_partition_vectors(
            spark.range(0, 27_000, numPartitions=5), count_ids, 9_000
        ).tolist()
        == [3] * 9_000
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    path = str(Path(os.environ["TOKENIZER_DIR"]) / name)
    encoder = Encoder(path)
    tokenizer = Tokenizer.from_file(path)

    @given(TEXTS)
    @settings(max_examples=300, deadline=None)
    def assert_token_ids_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [
            token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ]
        assert actual == [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]

    assert_token_ids_match()
