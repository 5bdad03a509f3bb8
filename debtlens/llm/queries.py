"""Predefined queries that run the corpus operators on the Parquet tables in a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from debtlens.llm.columns import split_on_whitespace
from debtlens.llm.decontamination import flag_contamination
from debtlens.llm.divergence import evaluate_quality
from debtlens.llm.jaccard_join import find_similarity_components
from debtlens.llm.kneser_ney import (
    classify_by_perplexity,
    train_ngram_model,
    select_trusted_documents,
)
from debtlens.llm.packing import tokenize_into_pieces, pack_pieces
from debtlens.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from debtlens.llm.secrets import DETECTORS, find_secrets
from debtlens.llm.substring_dedup import remove_repeated_passages
from debtlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    filter_urls,
    extract_host_and_path,
)
from debtlens.sources.storage import join_path

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{table_name}.parquet"))


def pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    docs = read_table(spark, data_dir)
    return score_pseudo_likelihood(docs, train_masked_model(docs))


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and verdict under a model trained on high-quality, non-toxic documents."""
    docs = read_table(spark, data_dir)
    trusted_ids = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    return classify_by_perplexity(
        docs, train_ngram_model(select_trusted_documents(docs, trusted_ids))
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir))
    digest = F.sha2(F.concat_ws(" ", split_on_whitespace("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base quality metrics, its divergences from its language, and whether it is kept."""
    return evaluate_quality(read_table(spark, data_dir))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the matching benchmark items."""
    return flag_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong matches, plus all spans, including linked weak matches."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    strong_kinds = [detector.kind for detector in DETECTORS if not detector.weak]
    return find_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's placement and token id checksum."""
    pieces = tokenize_into_pieces(read_table(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict. Labels are joined on the path's trailing document id; low quality or toxic is bad."""
    pages = read_table(spark, data_dir, "pages")
    doc_id = F.regexp_extract(
        extract_host_and_path()[1], r"/([0-9]+)(\.html|/)?$", 1
    ).try_cast("long")
    labelled = pages.select("url", doc_id.alias("doc_id")).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    return filter_urls(
        pages, labelled.selectExpr("url", "quality = 0 OR toxic = 1 AS bad"), URL_RULES
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity of at least 0.9 on three-word shingles."""
    return find_similarity_components(
        read_table(spark, data_dir), shingle_words=3, threshold=0.9
    )
