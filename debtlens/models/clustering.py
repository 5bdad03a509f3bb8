"""Clustering of countries by the shape of their debt trajectories, independent of scale.

Uses k-means initialized from equal-sized buckets of overall growth, which MLlib's estimator doesn't
support. It needs no seed, and since no iteration increases the error, the result is at least as good
as the initial buckets. Each iteration is a single aggregation that returns ``k`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtlens.config import END_YEAR, START_YEAR
from debtlens.functions.sql_text import constant_array
from debtlens.operators.history import amounts_by_year
from debtlens.operators.ordering import number_rows
from debtlens.schemas import year_column


def build_debt_trajectories(
    debt_df: DataFrame, start_year: int = START_YEAR, end_year: int = END_YEAR
) -> DataFrame:
    """Compute ``path``, the log growth since ``start_year``, for countries with positive debt in every year."""
    years = range(start_year, end_year + 1)
    history = F.array(*map(year_column, years)).cast("array<double>")
    history_df = amounts_by_year(debt_df, ["country_code"], years).select(
        "country_code", history.alias("history")
    )
    complete_df = history_df.filter(F.forall("history", lambda amount: amount > 0))
    trajectory = F.transform(
        F.slice("history", 2, len(years)),
        lambda amount: F.ln(amount / F.get("history", 0)),
    )
    return complete_df.select("country_code", trajectory.alias("path")).withColumn(
        "log_growth", F.element_at("path", -1)
    )


def cluster_debt_trajectories(
    debt_df: DataFrame,
    k: int = 4,
    start_year: int = START_YEAR,
    end_year: int = END_YEAR,
    tolerance: float = 0.02,
    max_steps: int = 1_000,
) -> DataFrame:
    """Assign each complete trajectory to one of at most ``k`` clusters, with its distance to the centroid.

    Converges once at most a ``tolerance`` fraction of countries would be reassigned to a nearer centroid.
    Raises ``RuntimeError`` if that does not happen within ``max_steps`` iterations.
    """
    trajectories_df = number_rows(
        build_debt_trajectories(debt_df, start_year, end_year),
        ["log_growth", "country_code"],
        "number",
    )
    n_countries = trajectories_df.count()
    n_dims = end_year - start_year
    cluster = _assign_ntile(F.col("number"), n_countries, k)
    centroids, _ = _update_centroids(trajectories_df, n_dims, cluster, cluster)
    for _ in range(max_steps):
        next_cluster = _nearest_cluster(centroids)
        next_centroids, n_reassigned = _update_centroids(
            trajectories_df, n_dims, cluster, next_cluster
        )
        if n_reassigned <= tolerance * n_countries:
            break
        cluster, centroids = next_cluster, next_centroids
    else:
        raise RuntimeError(f"The clusters have not settled after {max_steps} steps.")

    distance = F.sqrt(_squared_distance(_centroids_to_map(centroids)[F.col("cluster")]))
    assignments_df = trajectories_df.withColumn("cluster", cluster)
    return assignments_df.select(
        "country_code", "log_growth", "cluster", distance.alias("distance")
    )


def _assign_ntile(row_number: Column, n_rows: int, k: int) -> Column:
    """Split row numbers 1 to ``n_rows`` into ``k`` contiguous buckets, with earlier buckets taking the remainder."""
    bucket_size, remainder = divmod(n_rows, k)
    bucket_ends = [
        bucket * bucket_size + min(bucket, remainder) for bucket in range(1, k)
    ]
    return sum(((row_number > end).cast("int") for end in bucket_ends), F.lit(0))


def _update_centroids(
    trajectories_df: DataFrame, n_dims: int, old_cluster: Column, new_cluster: Column
) -> tuple[dict[int, list[float]], int]:
    """Return the centroid of each new cluster and the number of reassigned countries."""
    centroid = F.expr(
        "array({})".format(", ".join(f"avg(path[{index}])" for index in range(n_dims)))
    )
    assignments_df = trajectories_df.select(
        "path", old_cluster.alias("old"), new_cluster.alias("new")
    )
    clusters = (
        assignments_df.groupBy("new")
        .agg(centroid.alias("mean"), F.expr("count_if(old != new) AS moved"))
        .collect()
    )
    return {row.new: row.mean for row in clusters}, sum(row.moved for row in clusters)


def _centroids_to_map(centroids: dict[int, list[float]]) -> Column:
    return F.map_from_arrays(
        constant_array(centroids), constant_array(centroids.values())
    ).cast("map<int, array<double>>")


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = F.zip_with("path", centroid, lambda x, y: (x - y) * (x - y))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def _nearest_cluster(centroids: dict[int, list[float]]) -> Column:
    candidates = F.transform_values(
        _centroids_to_map(centroids),
        lambda cluster, centroid: F.struct(
            _squared_distance(centroid).alias("gap"), cluster.alias("cluster")
        ),
    )
    return F.array_min(F.map_values(candidates))["cluster"]
