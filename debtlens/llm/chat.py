"""Format conversations as training windows that fit a token budget.

A turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. In roles and
text, backslashes are doubled and ``<|`` is escaped as ``<\\|``, so content cannot be mistaken for a special token.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from debtlens.llm.columns import empty_if_null
from debtlens.llm.gather import store
from debtlens.llm.tokens import Encoder
from debtlens.llm.words import split_batch_by_size
from debtlens.operators.ordering import number_rows

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM, ASSISTANT = "system", "assistant"

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")
_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "n_repeated_turns": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "over_budget": pa.bool_(),
    }
)


@dataclass(frozen=True)
class WindowConfig:
    """Limits on window size and on the history repeated in addition to the system turn.

    Conversations are processed in sections of ``section_turns`` turns to bound task memory.
    Each section starts a new window.
    """

    max_tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384
    section_turns: int = 256


class _Turn(NamedTuple):
    position: int
    role: str
    header: str
    body: str
    header_ids: np.ndarray
    body_ids: np.ndarray


def format_windows(
    turns_df: DataFrame,
    budget: WindowConfig = WindowConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Split conversations (``conv_id``, ``turn``, ``role``, ``text``) into windows at turn boundaries.

    Each window starts with ``n_repeated_turns`` context turns: the conversation's first system turn and the
    most recent history that fits. New turns follow from the zero-based position ``first_turn`` up to the token
    budget, ending on an assistant turn where possible. Only new assistant text contributes to the loss, so
    each response is trained on once: ``loss_spans`` gives its code point offsets in ``text``, and ``loss_mask``
    marks its tokens in ``input_ids``. The two special tokens use the first two IDs after the vocabulary.

    Turns are never truncated: one that doesn't fit alongside the system turn gets a window flagged ``over_budget``.
    Null roles and text become empty strings. Null turn numbers sort last, ties are broken by role and
    text, duplicate rows are kept, and rows with a null ``conv_id`` form a single conversation.
    """
    if not 0 <= budget.history_turns <= budget.section_turns:
        raise ValueError("The repeated history cannot be longer than a section.")
    conversation_key = F.struct(F.col("conv_id").cast("long").alias("id")).alias(
        "conversation"
    )
    keyed_df = turns_df.select(
        conversation_key,
        F.isnull("turn").alias("unnumbered"),
        "turn",
        empty_if_null("role"),
        empty_if_null("text"),
    )
    long_conversations_df = store(
        keyed_df.groupBy("conversation")
        .count()
        .where(F.col("count") > budget.section_turns)
    )
    unsplit_df = keyed_df.join(
        long_conversations_df, "conversation", "left_anti"
    ).withColumn("section", F.lit(0))
    split_df = _split_into_sections(
        keyed_df.join(long_conversations_df, "conversation", "left_semi"), budget
    )
    grouped = unsplit_df.unionByName(split_df, allowMissingColumns=True).groupBy(
        "conversation.id", "section"
    )
    sections_df = grouped.agg(
        F.sort_array(F.collect_list(F.struct("position", *_TURN_SORT_COLUMNS))).alias(
            "turns"
        ),
        F.sum(F.octet_length("text")).alias("size"),
    )
    format_batches = partial(
        _format_sections, budget=budget, encoder=Encoder(tokenizer_path)
    )
    return sections_df.mapInArrow(format_batches, from_arrow_schema(_WINDOW_SCHEMA))


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Reverse ``escape`` and restore newlines in roles, which are escaped as ``\\n``."""
    return re.sub(r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], text)


def parse_turns(window_text: str) -> list[tuple[str, str]]:
    """Parse a formatted window into one ``(role, text)`` pair per turn."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(window_text)
    ]


def _split_into_sections(turns_df: DataFrame, budget: WindowConfig) -> DataFrame:
    """Assign each turn a ``position`` and ``section``, and copy earlier turns into sections that may need them as context."""
    numbered_df = number_rows(turns_df, ["conversation", *_TURN_SORT_COLUMNS], "number")
    first_system_turn = F.min(
        F.when(F.col("role") == SYSTEM, F.struct("number", "text"))
    ).alias("system")
    first_turns_df = store(
        numbered_df.groupBy("conversation").agg(
            F.min("number").alias("first"), first_system_turn
        )
    )
    position = F.col("number") - F.col("first")
    section = F.floor(position / budget.section_turns)
    offset = position % budget.section_turns

    def build_entry(section, row_number, role, text):
        fields = {
            "section": section,
            "position": row_number - F.col("first"),
            "role": role,
            "text": text,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    turn_columns = F.col("number"), F.col("role"), F.col("text")
    needs_system_turn = (offset == 0) & (
        F.col("system.number") < F.col("number") - budget.history_turns
    )
    entries = F.array(
        build_entry(section, *turn_columns),
        F.when(
            offset >= budget.section_turns - budget.history_turns,
            build_entry(section + 1, *turn_columns),
        ),
        F.when(
            needs_system_turn,
            build_entry(
                section, F.col("system.number"), F.lit(SYSTEM), F.col("system.text")
            ),
        ),
    )
    return numbered_df.join(first_turns_df, "conversation").select(
        "conversation", F.inline(F.array_compact(entries))
    )


def _format_sections(
    batches: Iterable[pa.RecordBatch], budget: WindowConfig, encoder: Encoder
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        chunk
        for batch in batches
        for chunk in split_batch_by_size(batch, batch["size"].to_numpy())
    ):
        sections = chunk.to_pylist()
        rendered_turns = _render_turns(
            [section["turns"] for section in sections], encoder
        )
        footer_ids = np.append(
            np.int32(encoder.vocabulary_size + 1), encoder.encode(pa.array(["\n"]))[0]
        )
        windows = []
        for section in sections:
            turns = list(islice(rendered_turns, len(section["turns"])))
            token_counts = [
                len(turn.header_ids) + len(turn.body_ids) + len(footer_ids)
                for turn in turns
            ]
            n_copied_turns = sum(
                turn.position < section["section"] * budget.section_turns
                for turn in turns
            )
            for context_indices, new_indices in _plan_windows(
                [turn.role for turn in turns], token_counts, n_copied_turns, budget
            ):
                window = _build_window(
                    [turns[index] for index in (*context_indices, *new_indices)],
                    len(context_indices),
                    footer_ids,
                )
                over_budget = len(window["input_ids"]) > budget.max_tokens
                windows.append(
                    window | {"conv_id": section["id"], "over_budget": over_budget}
                )
        yield pa.RecordBatch.from_pylist(windows, _WINDOW_SCHEMA)


def _render_turns(
    sections: Sequence[Sequence[dict]], encoder: Encoder
) -> Iterator[_Turn]:
    def tokenize(texts: list[str]) -> list[np.ndarray]:
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        return np.split(token_ids, offsets[1:-1])

    rows = [row for section in sections for row in section]
    positions = [
        row["position"] or index
        for section in sections
        for index, row in enumerate(section)
    ]
    headers = [escape(row["role"]).replace("\n", "\\n") + "\n" for row in rows]
    bodies = [escape(row["text"]) for row in rows]
    header_ids = (
        np.append(np.int32(encoder.vocabulary_size), token_ids)
        for token_ids in tokenize(headers)
    )
    prefixed_headers = (TURN_START + header for header in headers)
    return map(
        _Turn,
        positions,
        (row["role"] for row in rows),
        prefixed_headers,
        bodies,
        header_ids,
        tokenize(bodies),
    )


def _plan_windows(
    roles: Sequence[str], token_counts: Sequence[int], start: int, budget: WindowConfig
) -> Iterator[tuple[list[int], range]]:
    """Yield the indices of each window's context turns and new turns, beginning at turn ``start``."""
    prefix_sums = list(accumulate(token_counts, initial=0))
    system_index = roles.index(SYSTEM) if SYSTEM in roles else len(roles)
    while start < len(roles):
        pinned_indices = {system_index} if system_index < start else set()
        remaining_tokens = (
            budget.max_tokens
            - token_counts[start]
            - sum(token_counts[index] for index in pinned_indices)
        )
        history_start = bisect_left(
            prefix_sums,
            prefix_sums[start] - min(budget.history_tokens, remaining_tokens),
        )
        context_indices = sorted(
            pinned_indices.union(
                range(max(history_start, start - budget.history_turns), start)
            )
        )
        max_new_tokens = budget.max_tokens - sum(
            token_counts[index] for index in context_indices
        )
        end = max(
            start + 1,
            bisect_right(prefix_sums, prefix_sums[start] + max_new_tokens) - 1,
        )
        if end < len(roles):
            end = next(
                (
                    index
                    for index in range(end, start, -1)
                    if roles[index - 1] == ASSISTANT
                ),
                end,
            )
        yield context_indices, range(start, end)
        start = end


def _build_window(
    turns: Sequence[_Turn], n_repeated_turns: int, footer_ids: np.ndarray
) -> dict:
    text, loss_spans, token_segments, segment_mask = "", [], [], []
    for index, turn in enumerate(turns):
        is_target = index >= n_repeated_turns and turn.role == ASSISTANT
        text += turn.header
        if is_target:
            loss_spans.append((len(text), len(text) + len(turn.body)))
        text += f"{turn.body}{TURN_END}\n"
        token_segments += [turn.header_ids, turn.body_ids, footer_ids]
        segment_mask += [False, is_target, False]
    return {
        "first_turn": turns[n_repeated_turns].position,
        "n_repeated_turns": n_repeated_turns,
        "text": text,
        "loss_spans": loss_spans,
        "input_ids": np.concatenate(token_segments),
        "loss_mask": np.repeat(
            segment_mask, [len(segment) for segment in token_segments]
        ),
    }
