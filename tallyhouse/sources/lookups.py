"""Standard dimension table lookups."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import DimensionLookup


class TableProvider(Protocol):
    """Interface for reading the current contents of a lookup table by name."""

    def table(self, name: str) -> DataFrame: ...


def province_name(tables: TableProvider) -> DimensionLookup:
    return DimensionLookup(
        tables.table("dim_base_province"), "province_id", ["province_name"]
    )


def trademark_name(tables: TableProvider) -> DimensionLookup:
    return DimensionLookup(
        tables.table("dim_base_trademark"),
        "trademark_id",
        ["tm_name as trademark_name"],
    )


def spu_name(tables: TableProvider) -> DimensionLookup:
    return DimensionLookup(tables.table("dim_spu_info"), "spu_id", ["spu_name"])


def sku_lookup(tables: TableProvider, *fields: str) -> DimensionLookup:
    return DimensionLookup(tables.table("dim_sku_info"), "sku_id", fields)


def code_name_lookup(
    tables: TableProvider, prefix: str, required: bool = False
) -> DimensionLookup:
    """Build a lookup that maps ``<prefix>_code`` to ``<prefix>_name``."""
    fields = [f"dic_name as {prefix}_name"]
    return DimensionLookup(
        tables.table("dim_base_dic"),
        f"{prefix}_code",
        fields,
        table_key="dic_code",
        required=required,
    )


def category(tables: TableProvider, level: int) -> DimensionLookup:
    """Build a lookup for the category name at ``level`` and, below the top level, its parent ID."""
    fields = [f"category_name as category{level}_name"]
    if level > 1:
        fields.append(f"parent_id as category{level - 1}_id")
    return DimensionLookup(
        tables.table("dim_base_category").where(f"category_level = {level}"),
        f"category{level}_id",
        fields,
    )


def product_hierarchy_lookups(tables: TableProvider) -> list[DimensionLookup]:
    """Build the lookups that resolve a SKU's foreign keys to its product, brand and three category levels."""
    return [
        spu_name(tables),
        trademark_name(tables),
        *(category(tables, level) for level in (3, 2, 1)),
    ]
