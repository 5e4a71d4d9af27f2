"""Tests for the toxicity classifier on held-out labels and unseen spellings. The insults are synthetic."""

import random

import pytest

from tallyhouse.llm import toxicity
from tallyhouse.llm.queries import read_table, toxicity_scores
from tallyhouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpus import (
    documents,
    connect_duckdb,
    random_words,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def text(seed, *insults, word_count=100):
    return " ".join(
        random.Random(seed).sample(
            words := random_words(seed, word_count) + list(insults), len(words)
        )
    )


def make_labels_df(spark, rows):
    return (
        with_clashing_columns(spark.range(0))
        .drop("toxic")
        .unionByName(
            spark.createDataFrame(rows, "doc_id long, toxic int"),
            allowMissingColumns=True,
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, text(n, *(["blockheaded", "nincompoop"] if n % 5 == 0 else [])))
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (400, 0),
        (999, 1),
    ]
    return train_toxicity(
        documents(spark, rows + rows[:9] + [(400, None), (None, "x")]),
        make_labels_df(spark, labels),
    )


def test_detects_unseen_misspellings(spark, model):
    rows = [
        (1, text(1001, "bl0ckheaded", "NINCOMPOOOP!", "nincompop")),
        (2, text(1002)),
        (3, text(1003, "harmless")),
    ]
    assert collect_sorted_rows(drop_toxic(documents(spark, rows), model), "doc_id") == [
        (2,),
        (3,),
    ]


def test_scores_edge_case_rows_without_truncation(spark, model):
    long_text = " ".join(random_words(1, 200_000))
    rows = [
        (1, None),
        (2, ""),
        (None, " "),
        (4, "z" * 200_000),
        (5, long_text),
        (5, long_text),
        (6, long_text + " nincompoop" * 6000),
    ]
    docs_df = documents(spark, rows)
    scored_df = score_toxicity(docs_df, model)
    scores = dict(scored_rows := collect_sorted_rows(scored_df, "doc_id", "score"))
    assert scored_df.columns == drop_toxic(
        docs_df, model
    ).columns == docs_df.columns and len(scored_rows) == len(rows)
    assert 0 < scores[1] == scores[2] == scores[None] < 0.5
    assert max(scores[4], scores[5]) < 0.5 < scores[6] <= 1


def test_empty_training_set_flags_no_documents(spark):
    model = train_toxicity(documents(spark, []), make_labels_df(spark, []))
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert drop_toxic(documents(spark, [(1, "nincompoop")]), model).count() == 1


@pytest.mark.parametrize(
    "bounds, examples", [({"max_rows": 7}, 7), ({"max_bytes": 35}, 3)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bounds, examples):
    monkeypatch.setattr(toxicity, "fit", lambda texts, labels, config: len(texts))
    docs_df = documents(spark, [(n, f"{n:010}") for n in range(50)])
    assert (
        train_toxicity(
            docs_df, make_labels_df(spark, [(n, n % 2) for n in range(50)]), **bounds
        )
        == examples
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    data_dir = sample_dir("sf0.01")
    predictions = toxicity_scores(spark, data_dir).collect()
    labels = dict(
        connect_duckdb(data_dir).sql("select doc_id, toxic from labels").fetchall()
    )
    label_pairs = [
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.held_out and row.doc_id in labels
    ]
    assert label_pairs.count((0, 0)) + label_pairs.count((1, 1)) >= 0.95 * len(
        label_pairs
    )
    assert label_pairs.count((1, 1)) > 2 * label_pairs.count((1, 0))

    held_out_ids = tuple(row.doc_id for row in predictions if row.held_out)
    flip_expr = f"if(doc_id in {held_out_ids}, 1 - toxic, toxic) as toxic"
    flipped_labels_df = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", flip_expr
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, data_dir, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rerun_scores = dict(
        collect_sorted_rows(toxicity_scores(spark, str(tmp_path)), "doc_id", "score")
    )
    assert rerun_scores == pytest.approx({row.doc_id: row.score for row in predictions})
