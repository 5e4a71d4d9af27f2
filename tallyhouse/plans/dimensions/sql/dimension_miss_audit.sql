with lines as (
    select l.amount, l.province_id, l.sku_id, s.* exclude (sku_id), s.sku_id is not null as has_sku
    from current_lines l left join sku_snowflake s on s.sku_id = l.sku_id
), known as (
    select 'province' as lookup_name, id from dim_base_province
    union all select 'sku', id from dim_sku_info
    union all select 'spu', id from dim_spu_info
    union all select 'trademark', id from dim_base_trademark
    union all select 'category' || category_level, id from dim_base_category
), made as (
    select 'province' as lookup_name, province_id as id, amount from lines
    union all select 'sku', sku_id, amount from lines
    union all select 'spu', spu_id, amount from lines where has_sku
    union all select 'trademark', trademark_id, amount from lines where has_sku
    union all select 'category3', category3_id, amount from lines where has_sku
    union all select 'category2', category2_id, amount from lines
              where category3_id in (select id from known where lookup_name = 'category3')
    union all select 'category1', category1_id, amount from lines
              where category2_id in (select id from known where lookup_name = 'category2')
)
select lookup_name, id as missing_key, count(*) as line_ct, sum(amount) as order_amount
from made anti join known using (lookup_name, id)
group by all
