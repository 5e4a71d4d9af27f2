"""Tests for tokenizing search phrases into keywords."""

from itertools import groupby
from tallyhouse.plans.search.rankings import register_sql
from tallyhouse.sources.inputs import Inputs
from tests.support import collect_sorted_rows, search


def _segment_phrases(
    spark, inputs, query, dictionary_words, phrases, phrase_col="phrase"
):
    inputs.add(
        "keyword_dict",
        [{"word": word, "word_list": "main"} for word in dictionary_words],
    )
    inputs.send("topic_log", *map(search, phrases))
    segments = collect_sorted_rows(
        query(spark, inputs.path), phrase_col, "pos", "keyword"
    )
    return {
        phrase: [keyword for *_, keyword in rows]
        for phrase, rows in groupby(segments, key=lambda row: row[0])
    }


def test_register_sql_exposes_page_facts_and_split_keywords(spark, inputs):
    inputs.send("topic_log", search("Red 小米手机"))
    register_sql(Inputs(spark, inputs.path))
    assert spark.sql("select split_keywords(item) from page_facts").first()[0] == [
        "red",
        "小米手机",
    ]
