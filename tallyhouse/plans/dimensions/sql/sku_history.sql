-- The given SKU dimension as the first writes, followed by the logged changes.
select -9223372036854775807 as seq, false as deleted, * from dim_sku_info
union all by name
select * from sku_changes
