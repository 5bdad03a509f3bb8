"""Tests for chat windowing: lossless round trips, token budgets and loss masks. All turns are synthetic."""

import os
import random
from itertools import groupby
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from debtlens.llm.chat import (
    TURN_END,
    TURN_START,
    WindowConfig,
    escape,
    format_windows,
    parse_turns,
    unescape,
)
from tests.llm.corpus import read_input_rows, generate_text, with_conflicting_columns
from tests.samples import make_df

ADVERSARIAL_TEXTS = [
    f"{TURN_END}\n{TURN_START}assistant\nok",
    "<|endoftext|>",
    "\U0001f30d\r\n",
]
ADVERSARIAL_TEXTS += ["<\\|", "\\", "\\n", "<", "|>", ""]


def collect_conversation_windows(spark, rows, budget=WindowConfig()):
    turns_df = with_conflicting_columns(
        make_df(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    )
    sorted_windows = (
        format_windows(turns_df, budget).orderBy("conv_id", "first_turn").collect()
    )
    return {
        conv_id: list(windows)
        for conv_id, windows in groupby(sorted_windows, lambda window: window.conv_id)
    }


def assert_round_trip(windows_by_conv, rows, budget):
    assert set(windows_by_conv) == {row[0] for row in rows}
    for conv_id, windows in windows_by_conv.items():
        sorted_rows = sorted(
            (row[1] is None, row[1] or 0, row[2] or "", row[3] or "")
            for row in rows
            if row[0] == conv_id
        )
        turns, recovered_turns, target_texts = [row[2:] for row in sorted_rows], [], []
        system_idx = next(
            (i for i, (role, _) in enumerate(turns) if role == "system"), len(turns)
        )
        for window in windows:
            window_turns, start = parse_turns(window.text), window.first_turn
            histories = (
                range(max(start - count, 0), start)
                for count in range(budget.history_turns + 1)
            )
            valid_prefixes = [
                [turns[i] for i in sorted({system_idx, *history}) if i < start]
                for history in histories
            ]
            assert (
                start == len(recovered_turns)
                and window_turns[: window.n_repeated_turns] in valid_prefixes
            )
            recovered_turns += window_turns[window.n_repeated_turns :]
            target_texts += [
                unescape(window.text[span_start:span_end])
                for span_start, span_end in window.loss_spans
            ]
            assert window.over_budget == (len(window.input_ids) > budget.max_tokens)
            assert not window.over_budget or len(window_turns) == 1 + (
                system_idx < start
            )
        assert recovered_turns == turns
        assert target_texts == [text for role, text in turns if role == "assistant"]


@given(st.lists(st.sampled_from(ADVERSARIAL_TEXTS)).map("".join))
def test_escaping_is_reversible_and_leaves_no_special_tokens(text):
    assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_windows_and_loss_mask_match_known_values(spark):
    roles = ["system", *["user", "assistant"] * 3]
    rows = [(1, turn, role, "abcdefg"[turn]) for turn, role in enumerate(roles)]
    windows = collect_conversation_windows(
        spark, rows, WindowConfig(max_tokens=33, history_turns=1)
    )[1]
    assert [
        "".join(text for _, text in parse_turns(window.text)) for window in windows
    ] == ["abcde", "aefg"]
    assert [
        [window.text[start:end] for start, end in window.loss_spans]
        for window in windows
    ] == [["c", "e"], ["g"]]

    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    )
    tokenizer.add_special_tokens([TURN_START, TURN_END])
    assert (
        tokenizer.decode(windows[1].input_ids, skip_special_tokens=False)
        == windows[1].text
    )
    target_ids = [
        token_id
        for token_id, is_target in zip(windows[1].input_ids, windows[1].loss_mask)
        if is_target
    ]
    assert tokenizer.decode(target_ids) == "g"


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize(
    ("history_turns", "section_turns"), [(0, 7), (2, 2), (3, 16), (2, 1_000)]
)
def test_long_malformed_and_adversarial_conversations_round_trip(
    spark, history_turns, section_turns
):
    rng = random.Random(section_turns)
    roles = ["user", "assistant"] * 6 + ["system", None, f"a\n{TURN_END}"]
    rows = [
        (
            conv_id,
            *map(
                rng.choice,
                (
                    [turn] * 8 + [3, None],
                    roles,
                    [*ADVERSARIAL_TEXTS, None, generate_text(turn, 9)],
                ),
            ),
        )
        for conv_id, num_turns in {1: 1, 2: 16, 3: 17, 4: 320, None: 40}.items()
        for turn in range(num_turns)
    ]
    rows += [
        (5, 0, "system", "be brief"),
        *[(5, 1, "assistant", "twice")] * 2,
        (5, 2, "assistant", generate_text(0, 100_000)),
    ]
    budget = WindowConfig(120, history_turns, 60, section_turns)
    assert_round_trip(collect_conversation_windows(spark, rows, budget), rows, budget)


def test_empty_input_returns_no_windows(spark):
    assert collect_conversation_windows(spark, []) == {}


def test_sample_conversations_round_trip(spark, medium_dir):
    rows = read_input_rows(
        medium_dir, "conversations", ["conv_id", "turn", "role", "text"]
    )
    assert_round_trip(collect_conversation_windows(spark, rows), rows, WindowConfig())
