"""Connected components by graph contraction, using only joins and aggregations."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtlens.sources.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` in a two-column edge list with the smallest node in its component as ``label``.

    Each iteration maps every node to the lowest-ranked of itself and its neighbours, then drops
    self-loops. The first iteration ranks by node value, so a star graph centred on its smallest node
    converges immediately. Later iterations rank by a fresh hash, so any path shrinks by a constant
    factor each time and the number of iterations is logarithmic in its length.
    Nodes with only self-loops or edges to null are excluded.
    """
    links = materialize(links.toDF("a", "b").filter("a != b"))
    mappings = []
    for step in count():
        if links.isEmpty():
            break
        mappings.append(materialize(_first_neighbours(links, step)))
        links = materialize(_contract_edges(links, mappings[-1]))
    if len(mappings) <= 1:
        return mappings[0] if mappings else links.toDF("node", "label")

    labels_df = mappings.pop()
    for merge in reversed(mappings):
        labels_df = relabel(merge, labels_df)
    labels_df = materialize(labels_df)
    min_nodes_df = materialize(
        labels_df.groupBy("label").agg(F.min("node").alias("smallest"))
    )
    return labels_df.join(min_nodes_df, "label").select(
        "node", F.col("smallest").alias("label")
    )


def relabel(labels_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Remap each ``label`` through ``mapping_df``, leaving unmatched labels unchanged."""
    joined_df = labels_df.join(mapping_df.toDF("label", "final"), "label", "left")
    return joined_df.select("node", F.coalesce("final", "label").alias("label"))


def _first_neighbours(links: DataFrame, step: int) -> DataFrame:
    def build_sort_key(endpoint: str):
        return F.struct(
            (F.xxhash64(F.lit(step), endpoint) if step else F.lit(0)).alias("rank"),
            F.col(endpoint).alias("label"),
        )

    endpoints_df = links.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(build_sort_key("a"), build_sort_key("b")).alias("first"),
    )
    return endpoints_df.groupBy("node").agg(F.min("first")["label"].alias("label"))


def _contract_edges(links: DataFrame, merge: DataFrame) -> DataFrame:
    remapped_df = (
        links.join(merge.toDF("a", "new_a"), "a")
        .join(merge.toDF("b", "new_b"), "b")
        .filter("new_a != new_b")
    )
    return remapped_df.select(
        F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
    ).distinct()
