"""Tests for the pipeline stages on toxic, duplicate and edge-case rows. All documents and insults are synthetic."""

import pytest

import corpus_pipeline
from tallyhouse.llm.steps import checkpoint_step
from tests.llm.corpus import documents, random_words
from tests.support import collect_sorted_rows

CLEAN = {doc_id: " ".join(random_words(doc_id, 120)) for doc_id in range(100)}
TOXIC = {
    doc_id: " ".join([*random_words(doc_id, 120), "blockheaded", "nincompoop"])
    for doc_id in range(100, 130)
}
ROWS = [
    *CLEAN.items(),
    *TOXIC.items(),
    (200, CLEAN[0]),
    (201, CLEAN[1] + " and more"),
    (202, None),
    (203, ""),
    (204, " ".join(random_words(204, 100_000))),
    (None, " ".join(random_words(205, 50))),
    (2, CLEAN[2]),
]
RETAINED_DOC_IDS = {*range(1, 100), 200, 203, 204, None}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, ROWS).write.parquet(str(path / "documents.parquet"))
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(10, 125)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        str(path / "labels.parquet")
    )
    return str(path)


def test_each_stage_removes_expected_documents(spark, folder):
    docs_df, removed_ids = documents(spark, ROWS), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        retained_df = checkpoint_step(stage(spark, docs_df, folder))
        assert retained_df.dtypes == docs_df.dtypes
        removed_ids.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    docs_df.exceptAll(retained_df), "doc_id"
                )
            ]
        )
        docs_df = retained_df
    assert removed_ids == [list(TOXIC), [0, 2, 202], [201]]


def test_retained_documents_are_packed_exactly_once(spark, folder):
    first_chunks = collect_sorted_rows(
        corpus_pipeline.run(spark, folder).where("piece = 0"), "doc_id"
    )
    assert {doc_id for (doc_id,) in first_chunks} == RETAINED_DOC_IDS and len(
        first_chunks
    ) == len(RETAINED_DOC_IDS)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input(spark, folder, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, documents(spark, []), folder
        ).collect()
        == []
    )
