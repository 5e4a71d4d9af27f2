"""Convert lookup tables to and from the format used by the dimension job's store."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from tallyhouse.functions.json_fields import as_amount
from tallyhouse.sinks.dimension_store import DimensionStore
from tallyhouse.sources.inputs import Inputs


@dataclass(frozen=True)
class _TableMapping:
    """Maps an input table, or one of its category levels, to a store table, with column-to-cell renames."""

    given: str
    cells: dict[str, str]
    level: int | None = None

    def rows(self, inputs: Inputs) -> DataFrame:
        input_df = inputs.table(self.given)
        if self.level:
            input_df = input_df.where(f"category_level = {self.level}").drop(
                "category_level"
            )
        map_args = ", ".join(
            f"'{self.cells.get(column, column)}', string({column})"
            for column in input_df.columns
        )
        return input_df.selectExpr(
            f"{input_df.columns[0]} as row_key", f"map({map_args}) as cells"
        )

    def column(self, name: str) -> str:
        cell_expr = f"cells['{self.cells.get(name, name)}']"
        return f"{ {'price': as_amount(cell_expr), 'category_level': self.level}.get(name, cell_expr) } as {name}"


_TABLE_MAPPINGS = {
    **{
        name: _TableMapping(name, {})
        for name in (
            "dim_sku_info",
            "dim_spu_info",
            "dim_base_trademark",
            "dim_base_dic",
        )
    },
    "dim_base_province": _TableMapping("dim_base_province", {"province_name": "name"}),
    **{
        f"dim_base_category{level}": _TableMapping(
            "dim_base_category",
            {"category_name": "name", "parent_id": f"category{level - 1}_id"},
            level,
        )
        for level in (1, 2, 3)
    },
}


def seed_tables(inputs: Inputs) -> dict[str, DataFrame]:
    """Return the input lookup tables, mapped to the table and field names used in the CDC log."""
    return {name: mapping.rows(inputs) for name, mapping in _TABLE_MAPPINGS.items()}


@dataclass(frozen=True)
class SyncedTables:
    """Serves the lookup tables from the dimension store.

    An unseeded store contains only rows seen in the CDC log, so missing keys fall back to the input tables.
    """

    store: DimensionStore
    inputs: Inputs

    def table(self, name: str) -> DataFrame:
        input_df = self.inputs.table(name)
        mapped_dfs = [
            self._rows(table_name, mapping).selectExpr(
                *map(mapping.column, input_df.columns)
            )
            for table_name, mapping in _TABLE_MAPPINGS.items()
            if mapping.given == name
        ]
        return reduce(DataFrame.union, mapped_dfs) if mapped_dfs else input_df

    def _rows(self, table_name: str, mapping: _TableMapping) -> DataFrame:
        input_df = mapping.rows(self.inputs)
        stored_df = (
            self.store.table(table_name)
            if table_name in self.store.names()
            else input_df.limit(0)
        )
        return (
            stored_df
            if self.store.is_seeded
            else stored_df.union(input_df.join(stored_df, "row_key", "left_anti"))
        )
