"""End-to-end tests for the corpus pipeline. All documents are synthetic and the embedded credential is fake."""

import os
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from debtlens.llm.gather import store
from debtlens.sources.storage import list_names, get_checkpoint_dir
from tests.comparison import assert_scalable_plans
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    edge_case_rows,
    generate_text,
)
from tests.samples import make_df

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCS = {100 + i: generate_text(i, 300) for i in range(30)}
INJECTED_DOCS = {
    200: CLEAN_DOCS[100].upper(),
    201: CLEAN_DOCS[101],
    202: replace_words(CLEAN_DOCS[102], 150),
    203: f"{generate_text('leak', 200)} {BENCHMARK_ITEM}",
    204: f"{generate_text('secret', 300)} password=madeup123",
}


def write_tables(spark, data_dir, rows):
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    make_df(spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return spark.read.parquet(str(data_dir / "documents.parquet"))


def fail_first_task_attempt(docs):
    """Return the same rows, injecting a failure into the first attempt of every task that reads them."""

    def fail_on_first_attempt(batches):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return batches

    return docs.mapInArrow(fail_on_first_attempt, docs.schema)


@pytest.mark.usefixtures("cluster_like")
def test_each_stage_produces_expected_output_despite_task_failures(
    spark, tmp_path, executed_plans
):
    docs = write_tables(spark, tmp_path, [*CLEAN_DOCS.items(), *INJECTED_DOCS.items()])
    input_dtypes, dropped_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        ids_before = {row.doc_id for row in docs.collect()}
        docs = store(
            stage(spark, fail_first_task_attempt(docs.coalesce(2)), str(tmp_path))
        )
        dropped_ids.append(ids_before - {row.doc_id for row in docs.collect()})
        assert docs.dtypes == input_dtypes
    assert dropped_ids == [{200}, {201, 202}, {203}, set()]
    assert docs.filter("n_chars != length(text)").isEmpty()

    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    )
    pieces = corpus_pipeline.packing(
        spark, fail_first_task_attempt(docs), str(tmp_path)
    ).collect()
    texts = {
        piece.doc_id: tokenizer.decode(np.frombuffer(piece.ids, "<u4")[:-1].tolist())
        for piece in pieces
    }
    assert texts == CLEAN_DOCS | {
        204: INJECTED_DOCS[204].replace("password=madeup123", "[REDACTED]")
    }
    assert_scalable_plans(executed_plans)


def test_pipeline_handles_edge_case_rows_and_removes_intermediate_checkpoints(
    spark, tmp_path
):
    docs = write_tables(spark, tmp_path, edge_case_rows())
    checkpoints_before = set(list_names(spark, get_checkpoint_dir(spark)))
    pieces = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert {row.doc_id for row in pieces.collect()} == {-6, 8, 10}
    result_tables = {Path(path).parent.name for path in pieces.inputFiles()}
    assert (
        set(list_names(spark, get_checkpoint_dir(spark)))
        == checkpoints_before | result_tables
    )
    assert docs.count() == len(edge_case_rows())


def test_pipeline_handles_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()
