with counts as (
    select start_ts, item as sku_id, count(distinct mid) as device_ct
    from (select item, mid, (ts // 600000 - unnest(range(6))) * 600000 as start_ts from product_views)
    group by all
)
select $label(start_ts) as stt,
       cast(row_number() over (partition by start_ts order by device_ct desc, sku_id) as integer) as rnk,
       $label(start_ts + 3600000) as edt, sku_id, sku_name, device_ct
from counts left join dim_sku_info on id = sku_id
qualify rnk <= 5
