"""Stage-by-stage tests of the corpus pipeline on a synthetic corpus with injected edge cases."""

from collections import Counter

import corpus_pipeline
from starwright.sources.scratch import materialize
from tests.llm.support import (
    Doc,
    assert_rows_unchanged,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support.compare import values

CLEAN_DOCS = [
    Doc(number, generate_text(number, 300), f"source{number % 4}")
    for number in range(40)
]
DIRTY_DOCS = [
    Doc(50, "12345 ---"),
    Doc(51, "слово " * 9, lang=None),
    Doc(52, CLEAN_DOCS[2].text),
    Doc(53, CLEAN_DOCS[3].text + "\n"),
]


def test_each_stage_applies_and_preserves_clean_documents(spark):
    docs_df = make_documents_df(
        spark, [*CLEAN_DOCS, *DIRTY_DOCS, *make_edge_case_documents()]
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, ""))
        assert_rows_unchanged(result_df, docs_df)
        docs_df, ids_by_stage[name] = result_df, values(result_df, "doc_id")

    assert not {50, 51, 1000, 1001, 1002} & set(ids_by_stage["language_id"])
    assert ids_by_stage["language_id"] - ids_by_stage["exact_dedup"] == {
        52: 1,
        None: 1,
        1005: 2,
    }
    assert ids_by_stage["exact_dedup"] - ids_by_stage["simhash_dedup"] == {53: 1}
    assert all(
        ids_by_stage["simhash_dedup"][doc.doc_id] == 1
        and ids_by_stage["source_mix"][doc.doc_id] == 2
        for doc in CLEAN_DOCS
    )

    chunks = corpus_pipeline.pack(spark, docs_df, "").collect()
    assert (
        Counter(chunk.doc_id for chunk in chunks if chunk.start == 0)
        == ids_by_stage["source_mix"]
    )
    assert sum(chunk.length for chunk in chunks) == sum(
        chunk.doc_tokens for chunk in chunks if chunk.start == 0
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
