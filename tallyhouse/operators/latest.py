"""Deduplicate rows and merge changes by key. Uses only aggregations, so hot keys are reduced before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

# Sequence number that sorts before every message, used for rows that predate the change log.
MIN_SEQ = f"{-(2**63)}L"


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key in the given order."""
    return _select_row_per_key(df, keys, order_by, "min_by")


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key in the given order."""
    return _select_row_per_key(df, keys, order_by, "max_by")


def apply_changes(
    base: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply change records with ``seq`` and ``deleted`` columns to ``base``.

    A delete clears all of the row's values. Any other change upserts its non-null columns, so a null preserves
    the previous value. The result has a row for every key seen; ``deleted`` marks keys whose last change is a delete.
    """
    value_cols = [column for column in base.columns if column not in keys]
    last_writes = [
        expr(
            f"max(if(not deleted and {column} is not null, struct(seq, {column} as value), null)) as {column}"
        )
        for column in value_cols
    ]
    return (
        changes.unionByName(as_changes(base))
        .groupBy(*keys)
        .agg(
            expr("max(if(deleted, seq, null)) as _cleared"),
            expr("max(seq) as _last"),
            *last_writes,
        )
        .selectExpr(
            *keys,
            *(
                f"if({column}.seq < _cleared, null, {column}.value) as {column}"
                for column in value_cols
            ),
            "_last <=> _cleared as deleted",
        )
    )


def apply_cell_changes(
    base: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``apply_changes``, but for rows whose columns are only known at runtime and stored in the ``cells`` map."""
    entries_expr = "if(deleted, array(null), filter(map_entries(cells), cell -> cell.value is not null))"
    live_cells_expr = "transform(filter(_cells, c -> _cleared is null or c.seq > _cleared), c -> (c.field, c.value))"
    return (
        changes.unionByName(as_changes(base))
        .selectExpr(*keys, "seq", f"explode({entries_expr}) as cell")
        .groupBy(*keys, col("cell.key").alias("field"))
        .agg(expr("max(seq) as seq"), expr("max_by(cell.value, seq) as value"))
        .groupBy(*keys)
        .agg(
            expr("max(if(field is null, seq, null)) as _cleared"),
            expr(
                "collect_list(if(field is null, null, struct(field, value, seq))) as _cells"
            ),
        )
        .selectExpr(*keys, f"map_from_entries({live_cells_expr}) as cells")
        .selectExpr("*", "size(cells) = 0 as deleted")
    )


def apply_cell_images(
    base: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``apply_cell_changes``, but each change replaces the whole row, so a null clears the previous value."""
    latest_images = last_row_per_key(
        changes.unionByName(as_changes(base)), keys, ["seq"]
    )
    return latest_images.selectExpr(
        *keys,
        "map_filter(cells, (name, value) -> value is not null) as cells",
        "deleted",
    )


def as_changes(base: DataFrame) -> DataFrame:
    """Convert existing rows to upserts that precede every logged change."""
    return base.selectExpr("*", f"{MIN_SEQ} as seq", "false as deleted")


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in keys]
    row_expr = expr(
        f"{agg_func}(struct({', '.join(value_cols)}), struct({', '.join(order_by)})) as _row"
    )
    output_cols = [
        column if column in keys else f"_row.{column}" for column in df.columns
    ]
    return df.groupBy(*keys).agg(row_expr).selectExpr(*output_cols)
