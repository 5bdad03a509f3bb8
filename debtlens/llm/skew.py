"""Salted join for skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.session import get_shuffle_partitions

# Salt buckets are this many times smaller than an average partition, so two landing in one task don't cause skew.
_SHARES_PER_TASK = 4


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Inner join ``df`` with a materialized ``lookup_df`` that has one row per ``join_key`` and that key's row ``count``.

    Keys with more rows than fit in one salt bucket are salted by ``spread_by``. Adaptive query execution can miss
    this skew, since it measures compressed bytes and repeated keys compress well. Only the hashes of hot keys are
    broadcast, and there are fewer than ``_SHARES_PER_TASK`` times the shuffle partition count. ``count`` is dropped.
    """
    total_rows = lookup_df.agg(F.sum("count")).first()[0] or 0
    rows_per_salt = max(
        1, total_rows / (_SHARES_PER_TASK * get_shuffle_partitions(df.sparkSession))
    )
    n_salts = F.max(F.ceil(F.col("count") / rows_per_salt)).alias("_salts")
    hot_keys = (
        lookup_df.filter(F.col("count") > rows_per_salt)
        .groupBy(F.xxhash64(join_key).alias("_hash"))
        .agg(n_salts)
    )

    def add_salt_count(input_df: DataFrame) -> DataFrame:
        return (
            input_df.withColumn("_hash", F.xxhash64(join_key))
            .join(F.broadcast(hot_keys), "_hash", "left")
            .fillna({"_salts": 1})
        )

    salted_df = add_salt_count(df).select(
        *df.columns, F.pmod(F.xxhash64(spread_by), "_salts").alias("_salt")
    )
    exploded_salts = F.explode(F.expr("sequence(0, _salts - 1)")).alias("_salt")
    replicated_df = (
        add_salt_count(lookup_df)
        .select(*lookup_df.columns, exploded_salts)
        .drop("count")
    )
    return salted_df.join(replicated_df, [join_key, "_salt"]).drop("_salt")
