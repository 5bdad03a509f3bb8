"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. Every stage accepts an empty DataFrame;
see the underlying operators for edge-case handling.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtlens.llm.decontamination import drop_contaminated
from debtlens.llm.divergence import drop_low_quality
from debtlens.llm.gather import materialize_with_cleanup
from debtlens.llm.jaccard_join import drop_near_duplicates
from debtlens.llm.packing import tokenize_into_pieces, pack_pieces
from debtlens.llm.queries import read_table
from debtlens.llm.secrets import redact_secrets
from debtlens.sources.storage import IntermediateTableScope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or outliers for their language."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` if present. No documents are dropped."""
    redacted_df = redact_secrets(docs)
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and position in a 2,048-token sequence."""
    return pack_pieces(tokenize_into_pieces(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next stage completes.
    """
    docs = read_table(spark, sf_dir)
    previous_scope = IntermediateTableScope(spark)
    for _, stage in STAGES:
        with IntermediateTableScope(spark) as stage_scope:
            docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        previous_scope.remove()
        previous_scope = stage_scope
    return docs
