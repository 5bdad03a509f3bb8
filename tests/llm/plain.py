"""Naive pure-Python reference implementations of the corpus operators, used as test oracles."""

from __future__ import annotations

import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: list, size: int) -> list[tuple]:
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def remove_duplicate_spans(docs: list[tuple], size: int) -> list[list[str]]:
    """Return the words of each (id, text) after removing n-grams that also occur in a document with a lower id."""
    min_doc_id: dict[tuple, int] = {}
    for doc_id, text in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda doc: doc[0]
    ):
        for ngram in sliding_windows(words(text), size):
            min_doc_id.setdefault(ngram, doc_id)
    deduplicated = []
    for doc_id, text in docs:
        ngrams = [] if doc_id is None else sliding_windows(words(text), size)
        duplicate_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if min_doc_id[ngram] < doc_id
            for j in range(size)
        }
        deduplicated.append(
            [word for i, word in enumerate(words(text)) if i not in duplicate_positions]
        )
    return deduplicated


def base_quality_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(sliding_windows(tokens, 8))
    repeated_positions = {
        i + j
        for i, ngram in enumerate(sliding_windows(tokens, 8))
        if counts[ngram] > 1
        for j in range(8)
    }
    failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def find_high_confidence_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def shingles(text: str | None, size: int) -> frozenset:
    tokens = words((text or "").translate(_LOWER))
    return frozenset(sliding_windows(tokens, min(size, len(tokens))) if tokens else ())


def connected_components(docs: list[tuple], size: int, threshold: float) -> list[tuple]:
    """Return (id, shingle count, lowest id in the component) per document, using all-pairs Jaccard similarity."""
    shingle_sets = [(doc_id, shingles(text, size)) for doc_id, text in docs]
    numer, denom = Fraction(str(threshold)).as_integer_ratio()
    labels = {doc_id: doc_id for doc_id, _ in docs}
    for (a, left), (b, right) in combinations(
        [entry for entry in shingle_sets if entry[0] is not None and entry[1]], 2
    ):
        if labels[a] == labels[b] or denom * min(len(left), len(right)) < numer * max(
            len(left), len(right)
        ):
            continue
        if (denom + numer) * len(left & right) >= numer * (len(left) + len(right)):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = {
                node: min_label if label == max_label else label
                for node, label in labels.items()
            }
    return [
        (doc_id, len(shingle_set), labels[doc_id])
        for doc_id, shingle_set in shingle_sets
    ]


def overlaps(
    text: str | None, item: str | None, window: int = 17, min_matches: int = 13
) -> bool:
    """Return whether any alignment of the text and benchmark item has enough matching tokens within a window."""
    doc_tokens, item_tokens = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    required = min(min_matches, len(item_tokens))
    for shift in range(-len(item_tokens), len(doc_tokens)):
        matches = [
            i
            for i, token in enumerate(item_tokens)
            if 0 <= i + shift < len(doc_tokens) and doc_tokens[i + shift] == token
        ]
        if len(item_tokens) >= 8 and any(
            last - first < window
            for first, last in zip(matches, matches[required - 1 :])
        ):
            return True
    return False
