"""Pairwise-complete Pearson correlations between indicators.

To avoid generating a row per pair of amounts, Spark sorts the amounts into country-year vectors.
Tasks reduce blocks of vectors to partial sums using matrix multiplication, so only one row per block
and indicator pair is shuffled.

Large, nearly constant amounts cause catastrophic cancellation in those sums. Affected pairs are
recomputed from values shifted using decimal arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debtlens.operators.history import amounts
from debtlens.schemas import VALUE
from debtlens.session import register_module_by_value
from debtlens.sources.storage import materialize

register_module_by_value(__name__)

_VECTOR_KEY = ["country_code", "year"]
_PAIR_KEY = ["indicator_a", "indicator_b"]
_SUM_COLUMNS = ["n", "a", "b", "aa", "bb", "ab"]

# Blocks with more distinct indicators than this are split in half to bound the matrix size.
_BLOCK_INDICATORS = 1_024
# A centred sum of squares below this fraction of the raw sum of squares has lost too much precision.
_CANCELLATION_THRESHOLD = 1e-4


def compute_indicator_correlations(
    facts: DataFrame, min_pairs: int = 3, block_cells: int = 200_000
) -> DataFrame:
    """Compute the correlation of each indicator pair over the country-years where both have an amount.

    The correlation is null if either indicator is constant over those rows. Each task processes about
    ``block_cells`` amounts at a time, which bounds memory use without affecting the result.
    """
    is_vector_start = (
        F.row_number().over(Window.partitionBy(*_VECTOR_KEY).orderBy("indicator_code"))
        == 1
    )
    ordered = (
        amounts(facts)
        .withColumn("opens", is_vector_start)
        .sortWithinPartitions(*_VECTOR_KEY, "indicator_code")
    )
    vectors = ordered.select(
        "opens", "indicator_code", F.col(VALUE).cast("double").alias("amount")
    )
    schema = ", ".join(
        [
            *(f"{name} string" for name in _PAIR_KEY),
            *(f"{name} double" for name in _SUM_COLUMNS),
        ]
    )
    partial_sums = vectors.mapInArrow(
        lambda batches: _compute_partition_sums(batches, block_cells), schema
    )
    sums = partial_sums.groupBy(*_PAIR_KEY).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    pairs = materialize(sums.filter(F.col("n") >= min_pairs))

    centred = {
        name: F.expr(f"{name} - {name[0]} * {name[1]} / n")
        for name in ("ab", "aa", "bb")
    }
    is_unstable = (centred["aa"] < _CANCELLATION_THRESHOLD * F.col("aa")) | (
        centred["bb"] < _CANCELLATION_THRESHOLD * F.col("bb")
    )
    pair_count = F.col("n").cast("long").alias("pair_count")
    stable = pairs.filter(~is_unstable).select(
        *_PAIR_KEY, pair_count, _correlation(*centred.values())
    )
    return stable.union(
        _compute_shifted_correlations(
            facts, materialize(pairs.filter(is_unstable).select(*_PAIR_KEY))
        )
    )


def _correlation(covariance: Column, variance_a: Column, variance_b: Column) -> Column:
    value = F.try_divide(covariance, F.sqrt(variance_a * variance_b))
    return (
        F.when(F.abs(value) > 1, F.signum(value)).otherwise(value).alias("correlation")
    )


def _compute_shifted_correlations(facts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Correlate ``pairs`` after subtracting each side's minimum paired amount, so constant series become zero."""
    indicator_codes = pairs.select(
        F.explode(F.array(*_PAIR_KEY)).alias("indicator_code")
    )
    cells = amounts(facts.join(indicator_codes, "indicator_code", "left_semi")).select(
        *_VECTOR_KEY, "indicator_code", VALUE
    )
    left, right = (cells.toDF(*_VECTOR_KEY, f"indicator_{side}", side) for side in "ab")
    paired = left.join(pairs, "indicator_a").join(right, [*_VECTOR_KEY, "indicator_b"])
    minimums = materialize(
        paired.groupBy(*_PAIR_KEY).agg(
            *(F.min(side).alias(f"least_{side}") for side in "ab")
        )
    )
    a, b = ((F.col(side) - F.col(f"least_{side}")).cast("double") for side in "ab")
    correlation = _correlation(F.covar_pop(a, b), F.var_pop(a), F.var_pop(b))
    return (
        paired.join(minimums, _PAIR_KEY)
        .groupBy(*_PAIR_KEY)
        .agg(F.count("*").alias("pair_count"), correlation)
    )


def _compute_partition_sums(
    batches: Iterable[pa.RecordBatch], block_cells: int
) -> Iterator[pa.RecordBatch]:
    return (
        sums
        for block in _rebatch_by_vector(batches, block_cells)
        for sums in _compute_block_sums(block)
    )


def _rebatch_by_vector(
    batches: Iterable[pa.RecordBatch], block_cells: int
) -> Iterator[pa.Table]:
    """Regroup a partition's record batches into blocks aligned to country-year vector boundaries."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= block_cells:
            cells = pa.Table.from_batches(buffer)
            last_start = np.flatnonzero(cells["opens"].to_numpy())[-1]
            if last_start:
                yield cells[:last_start]
                buffer = cells[last_start:].to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _compute_block_sums(cells: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield the count, sums, sums of squares and cross-products per indicator pair in a block of vectors."""
    is_vector_start = cells["opens"].to_numpy()
    vector_starts = np.flatnonzero(is_vector_start)
    codes = pc.unique(cells["indicator_code"]).sort()
    if len(codes) > _BLOCK_INDICATORS and len(vector_starts) > 1:
        split_index = vector_starts[len(vector_starts) // 2]
        yield from _compute_block_sums(cells[:split_index])
        yield from _compute_block_sums(cells[split_index:])
        return

    indices = (
        pc.index_in(cells["indicator_code"], codes).to_numpy(),
        np.cumsum(is_vector_start) - 1,
    )
    values, present = np.zeros((2, len(codes), len(vector_starts)))
    values[indices], present[indices] = cells["amount"].to_numpy(), 1.0

    counts = present @ present.T
    sums = values @ present.T
    squares = (values * values) @ present.T
    a, b = np.nonzero(np.triu(counts, 1))
    pair_stats = (
        counts[a, b],
        sums[a, b],
        sums[b, a],
        squares[a, b],
        squares[b, a],
        (values @ values.T)[a, b],
    )
    yield pa.record_batch(
        [codes.take(a), codes.take(b), *pair_stats], [*_PAIR_KEY, *_SUM_COLUMNS]
    )
