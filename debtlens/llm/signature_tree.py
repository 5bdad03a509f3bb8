"""Signature trees for finding similar sets within one task without an all-pairs comparison.

Each set is hashed into a bitmap. A node stores the OR of the bitmaps in its subtree and the range of their
set sizes, which give an upper bound on the overlap between any set in one subtree and any set in another.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

_BITS_PER_TOKEN = 16


class TokenSet(NamedTuple):
    """A sorted array of distinct ``tokens``. Sets with the same ``label`` are known to be connected."""

    label: int
    tokens: np.ndarray


@dataclass
class Node:
    """A subtree. ``hidden`` is the most tokens any of its sets loses to hash collisions; ``member`` is a representative set."""

    bitmap: int
    smallest: int
    largest: int
    hidden: int
    member: TokenSet
    children: tuple[Node, ...] = ()
    height: int = 0
    connected: bool = True


def build_tree(token_sets: Sequence[TokenSet], n_bits: int) -> Node:
    """Build a balanced tree with bitmaps of ``n_bits`` bits. Sets with the same min and max tokens are adjacent."""
    sorted_sets = sorted(
        token_sets,
        key=lambda token_set: (
            token_set.tokens[0],
            token_set.tokens[-1],
            len(token_set.tokens),
        ),
    )
    nodes = [_build_leaf(token_set, n_bits) for token_set in sorted_sets]
    while len(nodes) > 1:
        nodes = [
            *map(_build_parent, nodes[::2], nodes[1::2]),
            *nodes[len(nodes) // 2 * 2 :],
        ]
    return nodes[0]


def max_overlap(left: Node, right: Node) -> int:
    """Return an upper bound on the intersection size of any set under ``left`` and any set under ``right``."""
    shared_bits = (left.bitmap & right.bitmap).bit_count()
    return min(
        shared_bits + min(left.hidden, right.hidden), left.largest, right.largest
    )


def spanning_links(
    left: Sequence[TokenSet], right: Sequence[TokenSet], threshold: Fraction
) -> list[tuple[int, int]]:
    """Pair each non-root label with the smallest label in its connected component of the ``all_links`` graph.

    Uses union-find to also prune node pairs whose sets are all already connected.
    """
    parents: dict[int, int] = {}

    def find_root(label: int) -> int:
        while (parent := parents.get(label, label)) != label:
            parents[label] = label = parents.get(parent, parent)
        return label

    def union(lower: int, higher: int) -> None:
        parents[higher] = lower

    _traverse_trees(left, right, threshold, find_root, union)
    return [(label, find_root(label)) for label in parents]


def all_links(
    left: Sequence[TokenSet], right: Sequence[TokenSet], threshold: Fraction
) -> list[tuple[int, int]]:
    """Return label pairs with Jaccard similarity >= ``threshold`` across the inputs, or within ``left`` if ``right`` is empty."""
    links: list[tuple[int, int]] = []
    _traverse_trees(
        left, right, threshold, lambda label: label, lambda *pair: links.append(pair)
    )
    return links


def _traverse_trees(
    left: Sequence[TokenSet],
    right: Sequence[TokenSet],
    threshold: Fraction,
    find_root: Callable[[int], int],
    add_link: Callable[[int, int], None],
) -> None:
    """Traverse two trees together and call ``add_link`` on the distinct root labels of similar sets, lower label first."""
    sizes = [len(token_set.tokens) for token_set in (*left, *right)]
    n_bits = 1 << (_BITS_PER_TOKEN * sum(sizes) // len(sizes)).bit_length()
    numerator, denominator = threshold.as_integer_ratio()

    def meets_threshold(overlap: int, a: Node, b: Node) -> bool:
        return denominator * overlap >= numerator * (a.smallest + b.smallest - overlap)

    def in_same_component(a: Node, b: Node) -> bool:
        return (
            a.connected
            and b.connected
            and find_root(a.member.label) == find_root(b.member.label)
        )

    def join_subtrees(a: Node, b: Node) -> None:
        if in_same_component(a, b) or not meets_threshold(max_overlap(a, b), a, b):
            return
        if a.height < b.height:
            a, b = b, a
        if a.children:
            for child in a.children:
                join_subtrees(child, b)
            a.connected = in_same_component(*a.children)
        elif meets_threshold(
            len(np.intersect1d(a.member.tokens, b.member.tokens, assume_unique=True)),
            a,
            b,
        ):
            add_link(*sorted((find_root(a.member.label), find_root(b.member.label))))

    def self_join(node: Node) -> None:
        if not node.connected:
            for child in node.children:
                self_join(child)
            join_subtrees(*node.children)
            node.connected = in_same_component(*node.children)

    if right:
        join_subtrees(build_tree(left, n_bits), build_tree(right, n_bits))
    else:
        self_join(build_tree(left, n_bits))


def _build_leaf(token_set: TokenSet, n_bits: int) -> Node:
    bits = np.zeros(n_bits, bool)
    bits[(token_set.tokens & np.uint64(n_bits - 1)).view(np.int64)] = True
    bitmap = int.from_bytes(np.packbits(bits).tobytes())
    size = len(token_set.tokens)
    return Node(bitmap, size, size, size - bitmap.bit_count(), token_set)


def _build_parent(a: Node, b: Node) -> Node:
    sizes = (
        min(a.smallest, b.smallest),
        max(a.largest, b.largest),
        max(a.hidden, b.hidden),
    )
    connected = a.connected and b.connected and a.member.label == b.member.label
    return Node(a.bitmap | b.bitmap, *sizes, a.member, (a, b), a.height + 1, connected)
