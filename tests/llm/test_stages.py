"""Tests of resuming a multi-stage run after a partial failure."""

import pytest
from pyspark.sql import functions as F

from starwright.llm.stages import run_stages
from tests.llm.support import Doc, make_documents_df
from tests.support.compare import values


def make_filter_stage(condition):
    return lambda spark, docs, folder: docs.filter(condition)


def breaking(spark, docs, folder):
    return docs.withColumn(
        "text",
        F.when(F.col("doc_id") == 4, F.raise_error("made-up failure")).otherwise(""),
    )


@pytest.fixture
def corpus(spark, tmp_path):
    make_documents_df(
        spark, [Doc(doc_id, "text") for doc_id in range(10)]
    ).write.parquet(f"{tmp_path}/in/documents.parquet")
    return f"{tmp_path}/in"


def test_rerun_skips_completed_stages(spark, corpus, tmp_path):
    with pytest.raises(Exception, match="made-up failure"):
        run_stages(
            spark,
            [("even", make_filter_stage("doc_id % 2 = 0")), ("low", breaking)],
            corpus,
            f"{tmp_path}/out",
        )
    even_result, low_result = run_stages(
        spark,
        [("even", breaking), ("low", make_filter_stage("doc_id < 5"))],
        corpus,
        f"{tmp_path}/out",
    )
    assert (even_result.rows, low_result.rows, low_result.read) == (
        5,
        3,
        even_result.wrote,
    )
    assert values(spark.read.parquet(low_result.wrote), "doc_id") == {0: 1, 2: 1, 4: 1}


def test_rejects_existing_output_from_different_input(spark, corpus, tmp_path):
    stages = [
        ("even", make_filter_stage("doc_id % 2 = 0")),
        ("none", make_filter_stage("false")),
    ]
    assert run_stages(spark, stages, corpus, f"{tmp_path}/out")[-1].rows == 0
    with pytest.raises(FileExistsError):
        run_stages(spark, stages[1:], corpus, f"{tmp_path}/out")
