"""Tests for sequence packing: the knapsack solver, the packing plan and lossless round trips of token IDs."""

import os
import zlib
from collections import Counter
from itertools import groupby
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from debtlens.llm import queries
from debtlens.llm.configuration_lp import (
    find_best_configurations,
    pack_best_fit,
    plan_sequences,
    solve_fractional_cover,
)
from debtlens.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    read_input_rows,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.samples import make_df


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    )
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = sorted(range(len(token_ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def assert_tightly_packed(packed, capacity):
    rows = (
        packed.orderBy("sequence_id", "offset")
        .select("sequence_id", "offset", "length")
        .collect()
    )
    for expected_id, (sequence_id, pieces) in enumerate(
        groupby(rows, lambda row: row.sequence_id)
    ):
        sequence_length = 0
        for piece in pieces:
            assert piece.offset == sequence_length
            sequence_length += piece.length
        assert sequence_id == expected_id and sequence_length <= capacity
    assert (
        rows[-1].sequence_id <= 1.005 * sum(row.length for row in rows) / capacity + 1
    )


@given(st.lists(st.integers(0, 50), min_size=1, max_size=120).filter(any))
def test_first_configuration_is_optimal_knapsack_solution(values):
    prices, best_values = [0, *values], [0]
    for capacity in range(1, len(prices)):
        best_values.append(
            max(
                prices[length] + best_values[capacity - length]
                for length in range(1, capacity + 1)
            )
        )
    configuration = next(
        find_best_configurations(np.array(prices, np.float32), tolerance=0)
    )
    assert (
        sum(configuration) <= len(values)
        and sum(prices[length] for length in configuration) == best_values[-1]
    )


@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1_000, 10**12]), min_size=1, max_size=40)
)
@settings(deadline=None)
def test_plan_assigns_every_piece_exactly_once(counts):
    assigned_counts = Counter()
    for configuration, n_sequences in plan_sequences(np.array([0, *counts])).items():
        assert 0 < sum(configuration) <= len(counts) and n_sequences > 0
        for length in configuration:
            assigned_counts[length] += n_sequences
    assert assigned_counts == Counter(dict(enumerate(counts, 1)))


def test_linear_program_outperforms_best_fit_on_hard_instance():
    counts = np.bincount(
        np.random.default_rng(0).integers(56, 112, 100_000), minlength=257
    )
    lower_bound = counts @ np.arange(257) / 256
    assert sum(solve_fractional_cover(counts).values()) < 1.02 * lower_bound
    assert (
        plan_sequences(counts).total()
        < 1.02 * lower_bound
        < 0.96 * pack_best_fit(Counter(), counts.tolist(), 256).total()
    )


@pytest.mark.usefixtures("cluster_like")
def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = edge_case_rows() + [
        (12, "a <|endoftext|> b"),
        (13, "a" + " a" * 62),
        (14, "a" + " a" * 63),
        *[(15, "copy")] * 300,
    ]
    packed = pack_pieces(
        with_conflicting_columns(
            tokenize_into_pieces(make_documents_df(spark, rows), capacity=64)
        ),
        capacity=64,
    )
    assert_same_rows(
        packed.select("doc_id", "piece", "start", "length", "ids"),
        reference_chunks(rows, 64),
    )
    assert_tightly_packed(packed, 64)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for piece in packed.select("sequence_id", "offset", "length", "ids").collect():
        assert piece.offset in sequences[piece.sequence_id].offsets
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :][: 4 * piece.length]
            == piece.ids
        )


def test_empty_input(spark):
    assert pack_pieces(tokenize_into_pieces(make_documents_df(spark, []))).isEmpty()


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            make_df(
                spark,
                "doc_id bigint, piece int, length bigint",
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
            ),
            8,
        )


def test_query_matches_reference(spark, small_dir):
    packed = queries.sequence_packing(spark, small_dir)
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_chunks(read_input_rows(small_dir), 2048)
    ]
    assert_same_rows(packed.drop("sequence_id", "offset"), expected)
    assert_tightly_packed(packed, 2048)
