"""Skew-resistant row numbers, ranks, running sums and lag/lead over groups of any size.

A Spark window sends each group to one task. Here the rows are instead sorted into range partitions
of about equal size, regardless of group boundaries. Each partition is processed independently, and
groups that span partitions are corrected from a carryover table of at most two rows per partition.

Partition bounds are sampled, so the sorted rows are materialized before anything is derived from
them. That keeps results consistent across task retries. To allow tied rows to be split across
partitions, end the sort order with a unique column.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from debtlens.functions.sql_text import constant_array
from debtlens.session import get_shuffle_partitions
from debtlens.sources.storage import materialize, create_small_dataframe

SortOrder = Sequence[Column | str]

_PARTITION_ID = "_slice"
_OFFSET = "_offset"
_KEY = "_key"
_GROUP_ID = "_run"
_APPROX_VALUE = "_rough"

# monotonically_increasing_id stores the row offset within a partition in its lower 33 bits.
_OFFSET_MASK = 2**33 - 1

# Partition bounds are chosen from a sample of this many keys per partition.
_SAMPLES_PER_PARTITION = 64


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with their 1-based ``position``.

    Spark limits each group to ``k`` rows per task before the shuffle, so large groups need no range partitioning.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def largest_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    tiebreakers: SortOrder,
    k: int,
) -> DataFrame:
    """Return the ``k`` rows with the largest values in each group, with their 1-based ``position``."""
    order = [F.desc(_APPROX_VALUE), F.desc(value_col), *tiebreakers]
    return top_per_group(_with_approx_value(df, value_col), group_cols, order, k).drop(
        _APPROX_VALUE
    )


def number_rows(df: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
    """Assign consecutive 1-based row numbers using a single shuffle."""
    partitioned = _range_partition_and_sort(df, order)
    partition_sizes = dict(partitioned.groupBy(_PARTITION_ID).count().collect())
    start_numbers = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    return partitioned.select(
        (F.get(constant_array(start_numbers), _PARTITION_ID) + F.col(_OFFSET)).alias(
            output_col
        ),
        *df.columns,
    )


def explode_and_number_cells(
    df: DataFrame,
    sort_key: Column,
    keep_cols: Sequence[str],
    cells: Column,
    num_cells: int,
    output_col: str,
    min_partitions: int = 1,
) -> DataFrame:
    """Explode an array of length ``num_cells`` into ``index`` and ``cell``, numbering non-null cells from 1.

    Cells are numbered by array index, then by ascending ``sort_key``. The rows are shuffled once and
    materialized before the explode, so ``keep_cols`` are not shuffled once per cell. The sort uses the
    larger of the shuffle partition count and ``min_partitions``.
    """
    num_partitions = max(min_partitions, get_shuffle_partitions(df.sparkSession))
    running_window = (
        Window.partitionBy(_PARTITION_ID)
        .orderBy(_KEY)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_counts = F.array(
        *(
            F.expr(f"count(_cells[{index}])").over(running_window)
            for index in range(num_cells)
        )
    )
    partitioned = _repartition_by_id(
        _with_range_partition_id(df, sort_key, num_partitions), num_partitions
    ).withColumns({_KEY: sort_key, "_cells": cells})
    counted = materialize(
        partitioned.select(
            *keep_cols, _PARTITION_ID, "_cells", running_counts.alias("_counts")
        )
    )

    # Running counts never decrease within a partition, so the maximum array is that of its last row.
    partition_counts = dict(
        sorted(counted.groupBy(_PARTITION_ID).agg(F.max("_counts")).collect())
    )
    offsets = list(
        accumulate(
            (
                counts[index]
                for index in range(num_cells)
                for counts in partition_counts.values()
            ),
            initial=0,
        )
    )
    offset_rows = [
        {
            _PARTITION_ID: partition_id,
            "_before": offsets[index : -1 : len(partition_counts)],
        }
        for index, partition_id in enumerate(partition_counts)
    ]
    schema = counted.select(_PARTITION_ID, F.col("_counts").alias("_before")).schema
    with_offsets = counted.join(
        F.broadcast(create_small_dataframe(df.sparkSession, offset_rows, schema)),
        _PARTITION_ID,
    )

    exploded = with_offsets.select(
        "*", F.posexplode_outer("_cells").alias("index", "cell")
    ).dropna(subset="cell")
    cell_number = F.get("_before", "index") + F.get("_counts", "index")
    return exploded.select(cell_number.alias(output_col), *keep_cols, "index", "cell")


def number_within_groups(
    df: DataFrame, group_cols: Sequence[str], value_col: str, tiebreaker: str
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, by ascending value, and the ``group_size``."""
    order = [*group_cols, _APPROX_VALUE, value_col, tiebreaker]
    numbered = number_rows(
        _with_approx_value(df, value_col), order, "_number"
    ).withColumn(_GROUP_ID, F.struct(*group_cols))
    group_stats = numbered.groupBy(*group_cols).agg(
        F.min("_number").alias("_first"), F.count("*").alias("group_size")
    )
    joined = numbered.join(
        materialize(group_stats).select(
            F.struct(*group_cols).alias(_GROUP_ID), "_first", "group_size"
        ),
        _GROUP_ID,
    )
    return joined.select(
        *df.columns,
        (F.col("_number") - F.col("_first") + 1).alias("position"),
        "group_size",
    )


def median_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    tiebreaker: str,
    output_col: str,
) -> DataFrame:
    """Compute the exact median of each group, averaging the two middle values of even-sized groups."""
    numbered = number_within_groups(
        df.select(*group_cols, value_col, tiebreaker), group_cols, value_col, tiebreaker
    )
    middle_rows = numbered.filter(
        (2 * F.col("position") - F.col("group_size")).between(0, 2)
    )
    return middle_rows.groupBy(*group_cols).agg(
        F.avg(value_col).cast("double").alias(output_col)
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    tiebreaker: str,
    output_col: str,
) -> DataFrame:
    """Add each row's rank in its group, by descending value. Ties share a rank and leave a gap."""
    descending_order = [F.desc(_APPROX_VALUE), F.desc(value_col)]
    partitioned = _range_partition_and_sort(
        _with_approx_value(df, value_col), [*group_cols, *descending_order, tiebreaker]
    )
    local_rank = F.rank().over(
        Window.partitionBy(_PARTITION_ID, *group_cols).orderBy(*descending_order)
    )
    ranked = _repartition_by_id(partitioned).withColumn(output_col, local_rank)
    for keys, carryover_col in (
        (group_cols, "_rows_before"),
        ([*group_cols, value_col], "_ties_before"),
    ):
        segments = _summarize_boundary_groups(
            partitioned, keys, F.count("*").alias("rows")
        )
        ranked = _join_carryover(
            ranked,
            keys,
            segments,
            F.sum("rows").over(_preceding_segments_window()).alias(carryover_col),
        )
    rank = (
        F.col(output_col) + F.zeroifnull("_rows_before") - F.zeroifnull("_ties_before")
    )
    return ranked.select(*df.columns, rank.alias(output_col))


def with_running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running sum per group, including the current row. ``value_col`` must not contain nulls."""
    running_window = (
        Window.partitionBy(_PARTITION_ID, *group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned = _range_partition_and_sort(df, [*group_cols, *order])
    summed = _join_carryover(
        _repartition_by_id(partitioned).withColumn(
            output_col, F.sum(value_col).over(running_window)
        ),
        group_cols,
        _summarize_boundary_groups(
            partitioned, group_cols, F.sum(value_col).alias("piece")
        ),
        F.sum("piece").over(_preceding_segments_window()).alias("_sum_before"),
    )
    return summed.select(
        *df.columns, (F.col(output_col) + F.zeroifnull("_sum_before")).alias(output_col)
    )


def with_neighbours(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    payload_cols: Sequence[str],
) -> DataFrame:
    """Add each row's ``position`` in its group, and the ``previous`` (lag) and ``next`` (lead) row.

    Both are structs of the columns in ``order`` and ``payload_cols``, and are null at group boundaries.
    """
    row_struct = F.struct(*order, *payload_cols)
    window = Window.partitionBy(_PARTITION_ID, *group_cols).orderBy(*order)
    window_exprs = {
        "position": F.row_number().over(window).cast("long"),
        "previous": F.lag(row_struct).over(window),
        "next": F.lead(row_struct).over(window),
    }
    partitioned = _range_partition_and_sort(df, [*group_cols, *order])
    joined = _join_carryover(
        _repartition_by_id(partitioned).withColumns(window_exprs),
        group_cols,
        _summarize_boundary_groups(
            partitioned,
            group_cols,
            F.count("*").alias("rows"),
            F.min(row_struct).alias("first"),
            F.max(row_struct).alias("last"),
        ),
        F.sum("rows").over(_preceding_segments_window()).alias("_rows_before"),
        F.lag("last").over(_segment_window()).alias("_entry_before"),
        F.lead("first").over(_segment_window()).alias("_entry_after"),
    )
    return joined.select(
        *df.columns,
        (F.col("position") + F.zeroifnull("_rows_before")).alias("position"),
        F.coalesce("previous", "_entry_before").alias("previous"),
        F.coalesce("next", "_entry_after").alias("next"),
    )


def _with_approx_value(df: DataFrame, value_col: str) -> DataFrame:
    """Add the value cast to double. Sorting by it first avoids most of the slow high-precision decimal comparisons."""
    return df.withColumn(_APPROX_VALUE, F.col(value_col).cast("double"))


def _range_partition_and_sort(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition, sort and materialize the rows, adding each row's partition id and offset within it."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    offset = F.monotonically_increasing_id().bitwiseAND(_OFFSET_MASK)
    return materialize(
        sorted_df.withColumns({_PARTITION_ID: F.spark_partition_id(), _OFFSET: offset})
    )


def _with_range_partition_id(
    df: DataFrame, sort_key: Column, num_partitions: int
) -> DataFrame:
    """Assign range partition ids by binary search over sampled keys, without shuffling the rows."""
    spark = df.sparkSession
    keyed = df.withColumn(_KEY, sort_key)
    sample = (
        keyed.select(_KEY)
        .orderBy(F.xxhash64(_KEY))
        .limit(_SAMPLES_PER_PARTITION * num_partitions - 1)
    )
    bounds_expr = F.filter(
        F.sort_array(F.collect_list(_KEY)),
        lambda _, index: (index + 1) % _SAMPLES_PER_PARTITION == 0,
    )
    bounds_table = sample.agg(bounds_expr.alias("bounds")).toArrow()
    bounds = spark.createDataFrame(bounds_table).scalar()
    result = keyed.withColumn(_PARTITION_ID, F.lit(0))
    for power in reversed(range(max(len(bounds_table["bounds"][0]), 1).bit_length())):
        candidate_id = F.col(_PARTITION_ID) + 2**power
        meets_lower_bound = F.get(bounds, candidate_id - 1) <= F.col(_KEY)
        result = result.withColumn(
            _PARTITION_ID,
            F.when(meets_lower_bound, candidate_id).otherwise(F.col(_PARTITION_ID)),
        )
    return result.drop(_KEY)


def _repartition_by_id(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Send each partition id to its own task; hash partitioning would let several ids collide."""
    return df.repartitionById(
        num_partitions or get_shuffle_partitions(df.sparkSession), _PARTITION_ID
    )


def _summarize_boundary_groups(
    partitioned: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate the groups that may span partitions into one segment per group and partition.

    Such a group contains the first row of some partition and is the first or last group wherever it
    occurs, so there are at most two segments per partition.
    """
    group_id = F.struct(*keys).alias(_GROUP_ID)
    boundary_groups = partitioned.filter(F.col(_OFFSET) == 0).select(group_id)
    boundary_rows = partitioned.select("*", group_id).join(
        F.broadcast(boundary_groups), _GROUP_ID, "left_semi"
    )
    return (
        boundary_rows.groupBy(_PARTITION_ID, *keys)
        .agg(*agg_exprs)
        .select("*", group_id)
    )


def _segment_window() -> WindowSpec:
    return Window.partitionBy(_GROUP_ID).orderBy(_PARTITION_ID)


def _preceding_segments_window() -> WindowSpec:
    return _segment_window().rowsBetween(Window.unboundedPreceding, -1)


def _join_carryover(
    df: DataFrame, keys: Sequence[str], segments: DataFrame, *carryover_exprs: Column
) -> DataFrame:
    """Join each segment's carryover from other partitions; it is null for groups within a single partition."""
    carryover = F.broadcast(segments.select(_PARTITION_ID, _GROUP_ID, *carryover_exprs))
    return (
        df.withColumn(_GROUP_ID, F.struct(*keys))
        .join(carryover, [_PARTITION_ID, _GROUP_ID], "left")
        .drop(_GROUP_ID)
    )
