-- Every value that a cell of the seeded dimension store has held. A record sees it if since < seq <= until.
with writes as (
    select sink_table, row_key, -9223372036854775807 as since, field, field_value from (
        select 'dim_sku_info' as sink_table, id as row_key, sku_name, spu_id, tm_id, category3_id from dim_sku_info
        union all by name select 'dim_spu_info' as sink_table, id as row_key, spu_name from dim_spu_info
        union all by name select 'dim_base_trademark' as sink_table, id as row_key, tm_name from dim_base_trademark
        union all by name
        select 'dim_base_province' as sink_table, id as row_key, province_name as name from dim_base_province
        union all by name
        select distinct 'dim_base_category' || category_level as sink_table, id as row_key, category_name as name,
               parent_id as category2_id, parent_id as category1_id
        from dim_base_category
    ) unpivot (field_value for field in (columns(* exclude (sink_table, row_key))))
    union all
    select c.sink_table, c.row_key, c.seq, f.field, f.field_value
    from dimension_writes c join change_cells f on f.seq = c.seq and list_contains(c.listed, f.field)
    where c.change_type is distinct from 'delete'
)
select *, least(
    lead(since, 1, 9223372036854775807) over (partition by sink_table, row_key, field order by since),
    (select min(d.seq) from dimension_writes d
     where d.change_type = 'delete' and d.sink_table = w.sink_table and d.row_key = w.row_key and d.seq > w.since),
    (select min(e.rule_seq) - 1 from rule_events e
     where e.layer = 'dim' and e.op in ('u', 'd') and e.sink_table = w.sink_table and e.rule_seq > w.since)) as until
from writes w
