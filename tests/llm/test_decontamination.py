"""Tests for spaced-seed matching against brute-force alignment. Benchmark items and perturbations are synthetic."""

import random
from itertools import combinations

import pytest

from debtlens.llm import queries
from debtlens.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import plain
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    read_input_rows,
    edge_case_rows,
    generate_text,
)
from tests.samples import make_df


def make_benchmark_df(spark, texts):
    return make_df(spark, "item_id bigint, text string", list(enumerate(texts)))


def test_seed_masks_cover_all_substitution_patterns():
    rule = OverlapRule()
    seed_positions = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in rule.masks
        for start in range(rule.window - len(mask) + 1)
    ]
    for substitutions in combinations(
        range(rule.window), rule.window - rule.min_matches
    ):
        assert any(positions.isdisjoint(substitutions) for positions in seed_positions)
    assert min(map(len, rule.masks)) <= rule.min_item_tokens


@pytest.mark.usefixtures("cluster_like")
def test_flags_match_brute_force_alignment(spark):
    rng = random.Random(2)
    items = [generate_text(size, size) for size in (7, 8, 12, 13, 15, 20, 45, 90)]
    rows = []
    for doc_id in range(160):
        words = rng.choice(items).split()[rng.choice([0, 0, 2, 25]) :][
            : rng.choice([14, 18, 99])
        ]
        substitutions = [
            i for i in range(len(words)) if rng.random() < doc_id % 4 * 0.12
        ]
        prefix = generate_text(doc_id + 500, doc_id % 40)
        suffix = generate_text(-1, doc_id % 3)
        rows.append(
            (
                doc_id,
                f"{prefix} {replace_words(' '.join(words), *substitutions)} {suffix}",
            )
        )
    matches = [
        [item_id for item_id, item in enumerate(items) if plain.overlaps(text, item)]
        for _, text in rows
    ]
    assert 20 < sum(map(bool, matches)) < 120
    flags_df = flag_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert_same_rows(
        flags_df,
        [(doc_id, bool(item_ids), item_ids) for doc_id, item_ids in enumerate(matches)],
    )


def test_overlap_tolerates_changes_to_case_punctuation_and_every_fourth_word(spark):
    item = generate_text("item", 39)
    perturbed_item = (
        replace_words(item, *range(3, 39, 4)).upper().replace(" ", "\u201d,\n")
    )
    docs_df = make_documents_df(
        spark, [(1, f"five words that come first: {perturbed_item}")]
    )
    overlaps_df = find_overlaps(docs_df, make_benchmark_df(spark, [item]))
    assert collect_rows(overlaps_df) == [(1, 0, 5, 44, 0)]


def test_overlaps_do_not_cross_document_boundaries(spark):
    words = generate_text("item", 20).split()
    docs_df = make_documents_df(
        spark, [(1, " ".join(words[:10])), (2, " ".join(words[10:]))]
    ).coalesce(1)
    assert find_overlaps(docs_df, make_benchmark_df(spark, [" ".join(words)])).isEmpty()


def test_handles_edge_case_rows(spark):
    benchmark_df = make_benchmark_df(
        spark,
        [
            generate_text("a", 30),
            generate_text("b", 30),
            generate_text("long", 200_000)[-200:],
            None,
            "",
        ],
    )
    docs_df = make_documents_df(spark, edge_case_rows())
    contaminated = {-6: [0], 7: [0], None: [0], 8: [1], 10: [2], 2**62: [2]}
    expected = [
        (doc_id, doc_id in contaminated, contaminated.get(doc_id, []))
        for doc_id, _ in edge_case_rows()
    ]
    assert_same_rows(
        flag_contamination(docs_df, benchmark_df.union(benchmark_df)), expected
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df),
        [row for row in collect_rows(docs_df) if row[0] not in contaminated],
    )


def test_handles_empty_inputs(spark):
    assert flag_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, [generate_text(1, 20)])
    ).isEmpty()
    assert collect_rows(
        flag_contamination(
            make_documents_df(spark, [(1, generate_text(1, 20))]),
            make_benchmark_df(spark, []),
        )
    ) == [(1, False, [])]


def test_query_finds_all_exact_matches_without_false_positives(spark, medium_dir):
    items = dict(read_input_rows(medium_dir, "benchmark", ["item_id", "text"]))
    item_ids_by_doc = {
        row.doc_id: row.item_ids
        for row in queries.decontamination(spark, medium_dir).collect()
    }
    for doc_id, text in read_input_rows(medium_dir):
        assert {item_id for item_id, item in items.items() if item in text} <= set(
            item_ids_by_doc[doc_id]
        )
        assert all(
            plain.overlaps(text, items[item_id]) for item_id in item_ids_by_doc[doc_id]
        )
    assert any(item_ids_by_doc.values())
