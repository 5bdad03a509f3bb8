"""Test sketches, models and iterative operators against brute-force results and holdout data."""

import math
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from debtlens.models.clustering import cluster_debt_trajectories
from debtlens.models.forecast import forecast
from debtlens.models.trend_index import compute_coverage_adjusted_trend
from debtlens.operators import graph
from debtlens.operators.correlation import compute_indicator_correlations
from debtlens.operators.distribution import (
    approximate_quantiles,
    approximate_reporters,
    compute_concentration,
)
from debtlens.queries import research, research_sql
from debtlens.queries.common_sql import AMOUNTS, TOTAL_DEBT_CODE_SQL
from debtlens.sources.tables import read_star
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.samples import make_star_from_amounts, make_fact_row, make_df


def facts_of(spark, rows):
    """Build a fact DataFrame from ``(country, amount, year[, indicator])`` tuples."""
    return make_df(
        spark,
        "debt_data",
        [make_fact_row(debt_id, *row) for debt_id, row in enumerate(rows)],
    )


def load_positive_debt(data_dir):
    sql = f"SELECT * FROM {AMOUNTS} WHERE indicator_code = {TOTAL_DEBT_CODE_SQL} AND debt_value_usd > 0"
    amounts_pdf = run_sql(sql, data_dir).to_pandas()
    return amounts_pdf.assign(log=np.log(amounts_pdf.debt_value_usd.astype(float)))


def test_quantiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    groups = defaultdict(list)
    for *key, amount in collect_rows(
        run_sql("SELECT indicator_code, year, debt_value_usd FROM debt_data", any_dir)
    ):
        groups[tuple(key)].append(amount)
    actual = collect_rows(research.approx_value_quantiles(spark, any_dir))
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for code, year, count, *estimates in actual:
        amounts = groups[code, year]
        assert count == len(amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.95), estimates):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts)
                <= (quantile + 0.01) * count
            )
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (quantile - 0.01) * count
            )


def test_quantiles_preserve_decimal_precision(spark):
    low = Decimal("2000000000000.0000")
    high = Decimal("2000000000000.0001")
    assert approximate_quantiles(
        make_star_from_amounts(spark, low, high).facts
    ).first()[3:] == (low, low, high, high)
    assert approximate_quantiles(
        make_star_from_amounts(spark, 1, 2, low, high).facts
    ).first()[3:] == (1, 2, low, high)


def test_approx_distinct_reporters_are_within_tolerance(spark, any_dir):
    sql = """SELECT year, coalesce(measure_type, 'Unknown'), count(*), count(DISTINCT country_code),
        count(DISTINCT (country_code, indicator_code))
        FROM debt_data JOIN indicators USING (indicator_code) GROUP BY ALL"""
    actual = sorted(collect_rows(research.approx_distinct_reporters(spark, any_dir)))
    for estimated, exact in zip(
        actual, sorted(collect_rows(run_sql(sql, any_dir))), strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_high_cardinality_sketches_are_accurate_and_ignore_duplicates(spark):
    star = make_star_from_amounts(spark, 1)
    code = star.total_code
    facts_df = spark.range(150_000).selectExpr(
        "string(id) AS country_code", f"'{code}' AS indicator_code", "2022 AS year"
    )
    baseline = approximate_reporters(star.with_facts(facts_df.coalesce(1))).first()
    with_duplicates = approximate_reporters(
        star.with_facts(facts_df.union(facts_df).repartition(7))
    ).first()
    assert (
        baseline[3:]
        == with_duplicates[3:]
        == pytest.approx((150_000, 150_000), rel=0.05)
    )


def test_gini_is_exactly_zero_for_equal_amounts(spark):
    row = compute_concentration(
        make_star_from_amounts(spark, *["1234567.8901"] * 20, 0, -5).facts
    ).first()
    assert (row.country_count, row.top_share_pct, row.gini) == (20, 50, 0)
    assert row.herfindahl == pytest.approx(1 / 20)


@pytest.mark.usefixtures("cluster_like")
def test_correlations_are_independent_of_block_size(spark, odd_dir):
    result_df = compute_indicator_correlations(
        read_star(spark, odd_dir).facts, block_cells=5
    )
    assert_matches_sql(result_df, research_sql.INDICATOR_CORRELATIONS, odd_dir)


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize("block_cells", [5, 50_000])
def test_correlations_of_large_and_nearly_constant_amounts(spark, block_cells):
    rows = [
        ("lone", 0, 2022, "flat"),
        ("lone", 1, 2022, "rare"),
        ("C1", 1, 2022, "rare"),
    ]
    for i in range(900):
        series = {"up": 10**13 + i, "down": 10**13 - 3 * i, "flat": "1234567.1"}
        rows += [(f"C{i}", amount, 2022, code) for code, amount in series.items()]
    actual = sorted(
        collect_rows(
            compute_indicator_correlations(
                facts_of(spark, rows), block_cells=block_cells
            )
        )
    )
    assert actual == [
        ("down", "flat", 900, None),
        ("down", "up", 900, pytest.approx(-1)),
        ("flat", "up", 900, None),
    ]


def test_correlations_detect_differences_below_double_precision(spark):
    rows = [(f"C{i}", f"9000000000000.000{i}", 2022, "a") for i in range(3)]
    rows += [(f"C{i}", i, 2022, "b") for i in range(3)] + [("unpaired", 0, 2022, "a")]
    assert_same_rows(
        compute_indicator_correlations(facts_of(spark, rows)), [("a", "b", 3, 1.0)]
    )


def test_correlations_when_indicators_exceed_block_size(spark):
    rows = [
        (f"C{n}", year * sign, year, f"S{n}{sign:+}")
        for n in range(600)
        for year in (1, 2, 3)
        for sign in (1, -1)
    ]
    expected = [(f"S{n}+1", f"S{n}-1", 3, -1.0) for n in range(600)]
    assert_same_rows(compute_indicator_correlations(facts_of(spark, rows)), expected)


@pytest.mark.usefixtures("cluster_like")
def test_connected_components_of_chain_hub_and_ring_graphs(spark, monkeypatch):
    chain = [(f"chain {i:04}", f"chain {i + 1:04}") for i in range(1_000)]
    hub = [("hub centre", f"hub {i}") for i in range(500)]
    ring = [(f"ring {i}", f"ring {(i + 1) % 9}") for i in range(9)]
    calls, original_fn = [], graph._first_neighbours
    monkeypatch.setattr(
        graph,
        "_first_neighbours",
        lambda edges, seed: calls.append(seed) or original_fn(edges, seed),
    )

    labels = collect_rows(
        graph.connected_components(
            make_df(spark, "a string, b string", chain + hub + ring * 2)
        )
    )
    assert len(labels) == 1_001 + 501 + 9
    assert {label for _, label in labels} == {"chain 0000", "hub 0", "ring 0"}
    assert all(node.split()[0] == label.split()[0] for node, label in labels)
    assert len(calls) <= 2 * math.log2(len(chain))


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_trend_index_matches_dummy_variable_regression(spark, request, folder):
    folder = request.getfixturevalue(folder)
    amounts_pdf = load_positive_debt(folder)
    year_dummies = pd.get_dummies(amounts_pdf.year, dtype=float)
    design_matrix = np.hstack(
        [year_dummies, pd.get_dummies(amounts_pdf.country_code, dtype=float)]
    )
    year_effects = np.linalg.lstsq(design_matrix, amounts_pdf.log, rcond=None)[0][
        : year_dummies.shape[1]
    ]
    index = 100 * np.exp(year_effects - year_effects[0])
    expected = zip(
        year_dummies.columns.tolist(),
        year_dummies.sum().astype(int).tolist(),
        index.tolist(),
    )
    assert_same_rows(research.coverage_adjusted_trend(spark, folder), expected)


def test_trend_index_only_links_years_connected_by_shared_countries(spark):
    rows = [
        ("A", 1, 2010),
        ("A", 2, 2012),
        ("B", 500, 2012),
        ("B", 1_500, 2013),
        ("B", 0, 2011),
        ("C", 7, 2011),
    ]
    expected = [(2010, 1, 100.0), (2011, 1, None), (2012, 2, 200.0), (2013, 1, 600.0)]
    assert_same_rows(compute_coverage_adjusted_trend(facts_of(spark, rows)), expected)


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_clustering_converges_and_is_no_worse_than_quartile_split(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    log_debt = (
        load_positive_debt(folder)
        .pivot(index="country_code", columns="year", values="log")
        .dropna()
    )
    trajectories = (
        log_debt.sub(log_debt[2010], axis=0)
        .drop(columns=2010)
        .sort_values([2022, "country_code"])
    )
    result_pdf = (
        research.cluster_debt_paths(spark, folder).toPandas().set_index("country_code")
    )
    assert sorted(result_pdf.index) == sorted(trajectories.index) and set(
        result_pdf.cluster
    ) <= {0, 1, 2, 3}
    result_pdf = result_pdf.loc[trajectories.index]

    centroids = trajectories.groupby(result_pdf.cluster).mean()
    np.testing.assert_allclose(result_pdf.log_growth, trajectories[2022], atol=1e-9)
    assigned_dist = np.linalg.norm(
        trajectories.to_numpy() - centroids.loc[result_pdf.cluster].to_numpy(), axis=1
    )
    np.testing.assert_allclose(result_pdf.distance, assigned_dist, atol=1e-9)
    nearest_dist = np.min(
        [
            np.linalg.norm(trajectories - centroid, axis=1)
            for centroid in centroids.to_numpy()
        ],
        axis=0,
    )
    assert np.mean(assigned_dist <= nearest_dist + 1e-12) >= 0.95
    baseline_sse = sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum()
        for quartile in np.array_split(trajectories.to_numpy(), 4)
    )
    assert (assigned_dist**2).sum() <= baseline_sse + 1e-9


def test_clustering_raises_when_not_converged(spark, medium_dir):
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_debt_trajectories(
            read_star(spark, medium_dir).total_debt(), tolerance=0, max_steps=1
        )


def test_clustering_is_scale_invariant(spark):
    growth_curves = {"flat": lambda offset: 1, "rising": lambda offset: 2**offset}
    rows = [
        (f"{name} {scale}", scale * curve(offset), 2010 + offset)
        for name, curve in growth_curves.items()
        for scale in (1, 1_000, 1_000_000)
        for offset in range(13)
    ]
    rows += [("gap", 1, year) for year in range(2011, 2023)]
    rows += [("zero", year - 2010, year) for year in range(2010, 2023)]
    assignments = cluster_debt_trajectories(facts_of(spark, rows), k=2).collect()
    assert len(assignments) == 6 and max(row.distance for row in assignments) < 1e-9
    assert len({(row.country_code.split()[0], row.cluster) for row in assignments}) == 2


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_forecast_beats_naive_baseline_on_holdout_year(spark, request, folder):
    forecast_df = research.forecast_next_year(
        spark, request.getfixturevalue(folder)
    ).where("actual_usd > 0")
    error_exprs = (
        f"avg(abs(ln({column}) - ln(actual_usd)))"
        for column in ("predicted_usd", "last_usd")
    )
    model_error, naive_error = forecast_df.selectExpr(*error_exprs).first()
    assert model_error < naive_error


def test_forecast_is_positive_and_finite_for_every_positive_series(spark, any_dir):
    forecast_df = research.forecast_next_year(spark, any_dir)
    sql = f"""SELECT country_code, indicator_code, max(debt_value_usd) FILTER (year = 2021) AS last_usd,
        max(debt_value_usd) FILTER (year = 2022) FROM {AMOUNTS} GROUP BY 1, 2 HAVING last_usd > 0"""
    assert_same_rows(
        forecast_df.drop("predicted_usd"), collect_rows(run_sql(sql, any_dir))
    )
    assert all(
        0 < value < math.inf
        for (value,) in collect_rows(forecast_df.select("predicted_usd"))
    )


def test_forecast_does_not_leak_future_data(spark, small_dir):
    facts_df = read_star(spark, small_dir).facts
    future_df = facts_df.where("year = 2022").withColumn(
        "debt_value_usd", -F.col("debt_value_usd")
    )
    altered_df = (
        facts_df.where("year < 2022")
        .union(future_df)
        .union(future_df.withColumn("year", F.lit(2023)))
        .repartition(5)
    )
    assert sorted(collect_rows(forecast(altered_df).drop("actual_usd"))) == sorted(
        collect_rows(forecast(facts_df).drop("actual_usd"))
    )


def test_forecast_learns_constant_growth_rate(spark):
    rng = random.Random(1)
    base_amounts = [rng.randrange(10**6, 10**9) for _ in range(100)]
    rows = [
        (f"C{i}", round(base * 1.2**offset), 2010 + offset)
        for i, base in enumerate(base_amounts)
        for offset in range(13)
    ]
    for row in forecast(facts_of(spark, rows)).collect():
        assert row.predicted_usd == pytest.approx(float(row.actual_usd), rel=0.01)


def test_forecast_uses_full_history_and_is_not_clamped(spark):
    def predict_with_history(years):
        rows = [(f"C{i}", 1, 2021) for i in range(300)]
        for year in years:
            rows += [
                (f"C{i}", 10_000**offset, year + offset, "old")
                for i in range(300)
                for offset in (0, 1)
            ]
        return forecast(facts_of(spark, rows)).first().predicted_usd

    assert predict_with_history([]) == 1
    assert predict_with_history([1970]) > 1_000


def test_models_return_no_rows_for_empty_input(spark, empty_dir):
    assert research.coverage_adjusted_trend(spark, empty_dir).isEmpty()
    assert research.cluster_debt_paths(spark, empty_dir).isEmpty()
