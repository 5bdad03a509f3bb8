"""Test the ordering operators against plain Python, with groups and ties that span multiple partitions."""

import random
import statistics
from itertools import accumulate

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from debtlens.operators import ordering
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import make_df

pytestmark = pytest.mark.usefixtures("cluster_like")

SCORES_SCHEMA = "id bigint, team string, score bigint"


@pytest.fixture(params=[0, 1, 5, 900], ids="{} rows".format)
def data(request):
    rng = random.Random(request.param)
    return [
        (
            row_id,
            rng.choice(["hot", None, f"team {row_id % 50}"]),
            rng.choice([7, 7, rng.randrange(-20, 20)]),
        )
        for row_id in range(request.param)
    ]


def group_by_team(rows):
    return [
        [row for row in rows if row[1] == team] for team in {row[1] for row in rows}
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    spark, data, partitions
):
    df = make_df(spark, SCORES_SCHEMA, data).repartition(partitions)
    sorted_rows = sorted(data, key=lambda row: (-row[2], row[0]))
    expected = [(number, *row) for number, row in enumerate(sorted_rows, start=1)]
    assert_same_rows(
        ordering.number_rows(df, [F.desc("score"), "id"], "number"), expected
    )


def test_cells_are_numbered_in_column_major_order(spark, data):
    cells = F.array(
        F.when(F.col("score") > 0, F.col("score")), F.lit(None), F.col("id")
    )
    numbered_df = ordering.explode_and_number_cells(
        make_df(spark, SCORES_SCHEMA, data),
        F.negative("id"),
        ["id"],
        cells,
        3,
        "number",
    )
    expected = [(row[0], 0, row[2]) for row in reversed(data) if row[2] > 0]
    expected += [(row[0], 2, row[0]) for row in reversed(data)]
    assert_same_rows(
        numbered_df, [(number, *cell) for number, cell in enumerate(expected, start=1)]
    )


def test_rank_counts_strictly_greater_values(spark, data):
    expected = [
        (*row, 1 + sum(other[2] > row[2] for other in team))
        for team in group_by_team(data)
        for row in team
    ]
    assert_same_rows(
        ordering.with_rank(
            make_df(spark, SCORES_SCHEMA, data), ["team"], "score", "id", "rank"
        ),
        expected,
    )


def test_running_sum(spark, data):
    expected = [
        (*row, total)
        for team in group_by_team(data)
        for row, total in zip(team, accumulate(r[2] for r in team))
    ]
    result_df = ordering.with_running_sum(
        make_df(spark, SCORES_SCHEMA, data), ["team"], ["id"], "score", "total"
    )
    assert_same_rows(result_df, expected)


def test_with_neighbours_adds_lag_and_lead(spark, data):
    expected = []
    for team in group_by_team(data):
        ids = [None, *(row[0] for row in team), None]
        expected += [
            (ids[pos], pos, ids[pos - 1], ids[pos + 1])
            for pos in range(1, len(team) + 1)
        ]
    result_df = ordering.with_neighbours(
        make_df(spark, SCORES_SCHEMA, data), ["team"], ["id"], ["score"]
    )
    assert_same_rows(
        result_df.selectExpr(
            "id", "position", "previous.id AS before", "next.id AS after"
        ),
        expected,
    )


def test_median_is_exact(spark, data):
    expected = [
        (team[0][1], float(statistics.median(row[2] for row in team)))
        for team in group_by_team(data)
    ]
    medians_df = ordering.median_per_group(
        make_df(spark, SCORES_SCHEMA, data), ["team"], "score", "id", "median"
    )
    assert_same_rows(medians_df, expected)


def test_skewed_group_is_split_across_partitions(spark):
    skewed_df = spark.range(30_000).withColumn("team", F.greatest("id", F.lit(10_000)))
    numbered_df = ordering.number_rows(skewed_df, ["team", "id"], "number")
    partition_sizes = [
        size
        for _, size in collect_rows(numbered_df.groupBy(F.input_file_name()).count())
    ]
    assert max(partition_sizes) < 30_000 / 5


def test_cell_numbering_distributes_skewed_group_in_single_shuffle(
    spark, executed_plans
):
    skewed_df = spark.range(30_000).withColumn("team", F.greatest("id", F.lit(10_000)))
    numbered_df = ordering.explode_and_number_cells(
        skewed_df, F.struct("team", "id"), ["id"], F.array("id"), 1, "number"
    )
    (window_plan,) = (plan for plan in executed_plans if "Window" in plan)
    assert window_plan.count(") Exchange") == 1
    assert numbered_df.filter("number != id + 1").isEmpty()
    assert len(numbered_df.inputFiles()) == 8


def test_row_numbers_are_stable_across_task_retries_and_reads(spark):
    def fail_once_then_reorder_rows(batches):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        for batch in batches:
            yield batch.take(random.sample(range(len(batch)), len(batch)))

    df = spark.range(0, 500, numPartitions=3).withColumn("score", F.shiftright("id", 4))
    numbered_df = ordering.number_rows(
        df.mapInArrow(fail_once_then_reorder_rows, df.schema), ["score"], "number"
    )
    first_read = sorted(collect_rows(numbered_df))
    assert [(number, score) for number, _, score in first_read] == [
        (i + 1, i >> 4) for i in range(500)
    ]
    assert sorted(row[1] for row in first_read) == list(range(500))
    assert sorted(collect_rows(numbered_df.repartition(2))) == first_read
