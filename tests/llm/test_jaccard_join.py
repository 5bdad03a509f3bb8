"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from debtlens.llm import queries, signature_tree
from debtlens.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)
from debtlens.llm.signature_tree import (
    TokenSet,
    build_tree,
    max_overlap,
    spanning_links,
)
from debtlens.llm.words import splitmix64
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import plain
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    read_input_rows,
    edge_case_rows,
    generate_text,
)

SETS = st.lists(st.sets(st.integers(0, 60), min_size=1), min_size=1, max_size=6)


def member(label, tokens):
    return TokenSet(label, np.sort(splitmix64(np.array(list(tokens), np.uint64))))


@given(SETS, SETS, st.sampled_from([8, 32, 256]))
def test_max_overlap_is_upper_bound_on_pairwise_overlap(left, right, width):
    trees = (
        build_tree([member(0, tokens) for tokens in side], width)
        for side in (left, right)
    )
    assert max_overlap(*trees) >= max(len(a & b) for a in left for b in right)


@pytest.mark.parametrize(
    ("shift", "links"), [(1_000, 0), (0, 255)], ids=["unrelated", "near copies"]
)
def test_tree_traversal_prunes_most_pairs(monkeypatch, shift, links):
    visits = []
    monkeypatch.setattr(
        signature_tree,
        "max_overlap",
        lambda a, b: visits.append(1) or max_overlap(a, b),
    )
    members = [
        member(label, [*range(label * shift, label * shift + 100), 10**9 + label])
        for label in range(256)
    ]
    assert len(list(spanning_links(members, [], Fraction(9, 10)))) == links
    assert len(visits) < 256 * 255 / 2 / 3


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize(
    ("size", "threshold", "block_documents"),
    [(3, 0.9, 512), (3, 0.9, 4), (5, 0.8, 7), (1, 0.3, 16), (2, 1.0, 512)],
)
def test_components_match_reference_near_threshold(
    spark, size, threshold, block_documents
):
    rng = random.Random(block_documents)
    texts = [
        generate_text(length, length) for length in (1, 2, 3, 6, 12, 40, 70, 90, 150)
    ]
    for i in range(220):
        words = rng.choice(texts[-30:] + texts).split()
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.choice([0, 1, 1, 3])] = rng.choice(
            [[], [f"new{i}"], ["The", "END"]]
        )
        texts.append(" ".join(words))
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    components = find_similarity_components(
        make_documents_df(spark, rows),
        size,
        threshold,
        block_documents,
        sketch_cells=64,
    )
    assert_same_rows(components, plain.connected_components(rows, size, threshold))


def test_finds_all_similar_pairs_without_expanding_exact_duplicates(spark):
    text = generate_text("family", 100)
    rows = [
        (doc_id, replace_words(text, *range(doc_id, 100, 70))) for doc_id in range(45)
    ]
    sets = [plain.shingles(text, 3) for _, text in rows]
    pairs = [
        (a, b)
        for a, b in combinations(range(45), 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    actual = find_similar_pairs(
        make_documents_df(spark, [*rows, (50, rows[40][1]), (51, rows[40][1])]),
        3,
        0.8,
        block_documents=8,
    )
    assert 100 < len(pairs) < 900
    assert_same_rows(
        actual, [(40, 50, True), (40, 51, True), *((a, b, False) for a, b in pairs)]
    )


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "A B c d e f g h i"),
        (3, "a b c d e f g h"),
        (4, "\xc9"),
        (5, "\xe9"),
    ]
    expected = [(1, 10, 1), (2, 9, 1), (3, 8, 3), (4, 1, 4), (5, 1, 5)]
    assert_same_rows(
        find_similarity_components(make_documents_df(spark, rows), 1, 0.9), expected
    )


def test_edge_case_rows(spark):
    docs = make_documents_df(spark, edge_case_rows())
    assert_same_rows(
        find_similarity_components(docs, 3, 0.9),
        plain.connected_components(edge_case_rows(), 3, 0.9),
    )


def test_deduplication_keeps_one_document_per_component(spark):
    text = generate_text("d", 200)
    variants = [
        *[(20, text)] * 2,
        (21, replace_words(text, 9)),
        (22, replace_words(text, *range(0, 200, 9))),
    ]
    docs = make_documents_df(spark, edge_case_rows() + variants)
    deduplicated = collect_rows(drop_near_duplicates(docs))
    assert set(deduplicated) <= set(collect_rows(docs))
    assert sorted((row[0] for row in deduplicated), key=str) == [
        -6,
        1,
        10,
        11,
        2,
        20,
        22,
        3,
        4,
        5,
        8,
        None,
        None,
    ]


def test_empty_input(spark):
    assert find_similarity_components(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference(spark, medium_dir):
    assert_same_rows(
        queries.jaccard_join(spark, medium_dir),
        plain.connected_components(read_input_rows(medium_dir), 3, 0.9),
    )
