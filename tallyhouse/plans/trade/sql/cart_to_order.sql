with adds as (
    select a.* from dwd_cart_add a join topic_db m using (seq)
    where a.ts is not null and user_id is not null and sku_id is not null
    qualify row_number() over (partition by m.payload order by seq) = 1
), outcomes as (
    select $day(ts * 1000) as dt, source_type,
           exists (select 1 from dwd_order_detail l
                   where l.user_id = a.user_id and l.sku_id = a.sku_id and l.ts - a.ts between 0 and 86400) as converted
    from adds a
)
select dt, source_type, count(*) as add_ct, count(*) filter (converted) as converted_ct,
       (add_ct - converted_ct) / add_ct as abandon_rate
from outcomes
group by dt, source_type
