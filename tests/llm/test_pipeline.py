"""Tests for the corpus pipeline on synthetic documents. The secret token in the test data is fake."""

import corpus_pipeline
from cabinmart.runtime import materialize
from tests.compare import assert_same_rows, collect_by_key
from tests.llm.corpora import make_documents_df, generate_text
from tests.llm.test_packing import expected_pieces


def test_each_stage_transforms_previous_stage_output(spark, odd_docs):
    original = generate_text(11, 300)
    passage = generate_text(12, 51)
    texts_by_id = {
        101: generate_text(10, 200),
        102: "12345 67890",
        103: original,
        104: original,
        105: f"{original} ouou",
        106: f"{generate_text(14, 60)}-{passage}-an",
        107: f"ing+{passage}+{generate_text(15, 60)}",
        108: f'{generate_text(13, 80)} token = "{"0a1b" * 10}"',
    }
    docs = odd_docs.unionByName(
        make_documents_df(spark, texts_by_id.items()), allowMissingColumns=True
    )
    expected_changes = [
        {102: None},
        {104: None, 105: None},
        {106: f"{generate_text(14, 60)}--an", 107: f"ing++{generate_text(15, 60)}"},
        {108: f'{generate_text(13, 80)} token = "[SECRET]"'},
    ]

    for (_, stage), stage_changes in zip(corpus_pipeline.STAGES, expected_changes):
        docs = materialize(stage(spark, docs, ""))
        texts_by_id = {
            doc_id: text
            for doc_id, text in (texts_by_id | stage_changes).items()
            if text
        }
        assert docs.dtypes == odd_docs.dtypes
        assert (
            collect_by_key(docs.where("doc_id BETWEEN 101 AND 108"), "doc_id", "text")
            == texts_by_id
        )

    packed = corpus_pipeline.pack_sequences(spark, docs, "").drop(
        "ids_crc32", "sequence_id", "offset"
    )
    assert_same_rows(packed, list(expected_pieces(docs.collect())))


def test_empty_corpus_returns_no_sequences(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")

    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
