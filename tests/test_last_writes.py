"""Tests for point-in-time dimension lookups. All rows are synthetic."""

import pytest

from tallyhouse.operators.joins import join_last_writes
from tallyhouse.session import clone_session
from tallyhouse.sinks.dimension_store import DimensionStore
from tallyhouse.sinks.folders import Folder
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "options",
    [{}, {"spark.tallyhouse.broadcast_rows": "1"}],
    ids=["broadcast", "merged"],
)
def test_join_last_writes_uses_latest_prior_non_null_value_per_column(spark, options):
    session = clone_session(spark, options)
    writes_df = session.sql(
        "values ('k', 2, 'a2', 'b2'), ('k', 4, 'a4', null), ('k', 6, null, 'b6'), ('k', 7, 'a7', null), "
        "(null, 1, 'n', null) as t(id, seq, a, b)"
    )
    facts_df = session.sql(
        "values ('k', 2), ('k', 3), ('k', 5), ('k', 7), ('k', 8), ('x', 9), (null, 10) as t(id, seq)"
    )
    assert collect_sorted_rows(
        join_last_writes(facts_df, writes_df, "id"), "seq", "a", "b"
    ) == [
        (2, None, None),
        (3, "a2", "b2"),
        (5, "a4", "b2"),
        (7, "a4", "b6"),
        (8, "a7", "b6"),
        (9, None, None),
        (10, "n", None),
    ]


def test_as_of_lookup_avoids_union_for_small_history(spark, tmp_path, capsys):
    store = DimensionStore(Folder(spark, str(tmp_path)))
    store.seed(
        {"brands": spark.sql("select '1' as row_key, map('name', 'first') as cells")}
    )
    facts_df = spark.range(2).selectExpr("id as seq", "string(id) as brand")
    enriched_df = store.look_up_as_of(facts_df, "brands", "brand", brand_name="name")
    assert collect_sorted_rows(enriched_df) == [(0, "0", None), (1, "1", "first")]
    enriched_df.explain()
    assert "Union" not in capsys.readouterr().out
