"""Entity resolution for country codes linked by shared or inherited names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.functions.text import null_if_empty
from debtlens.operators.cleaning import normalize_cells
from debtlens.operators.graph import connected_components
from debtlens.sources.storage import materialize


def resolve_country_identities(wide_df: DataFrame) -> DataFrame:
    """Assign each country code in a raw export to a group of codes transitively linked by shared names.

    Each group is identified by its lowest code and includes its distinct code and name counts.
    """
    normalized_df = normalize_cells(wide_df.select("country_code", "country_name"))
    countries_df = normalized_df.select(
        null_if_empty("country_code").alias("code"),
        null_if_empty("country_name").alias("name"),
    )
    code_names_df = materialize(countries_df.dropna(subset="code").distinct())

    # Link each code to the lowest code sharing its name, so even a common name needs only one edge per code.
    min_codes_df = materialize(
        code_names_df.dropna(subset="name")
        .groupBy("name")
        .agg(F.min("code").alias("anchor"))
    )
    labels_df = connected_components(
        code_names_df.join(min_codes_df, "name").select("code", "anchor")
    ).toDF("code", "label")

    # Attribute each name to its lowest code to avoid double counting.
    name_counts_df = code_names_df.select("code", F.lit(0).alias("names")).union(
        min_codes_df.select("anchor", F.lit(1))
    )
    codes_df = name_counts_df.groupBy("code").agg(F.sum("names").alias("names"))
    count_exprs = [F.count("*").alias("members"), F.sum("names").alias("group_names")]
    group_counts_df = (
        codes_df.join(labels_df, "code").groupBy("label").agg(*count_exprs)
    )
    membership_df = labels_df.join(materialize(group_counts_df), "label")
    return codes_df.join(membership_df, "code", "left").select(
        F.col("code").alias("country_code"),
        F.coalesce("label", "code").alias("group_code"),
        F.coalesce("members", F.lit(1)).alias("code_count"),
        F.coalesce("group_names", "names").alias("name_count"),
    )
