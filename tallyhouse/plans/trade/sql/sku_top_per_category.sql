select dt, category3_id,
       cast(row_number() over (partition by dt, category3_id order by sum(amount) desc, sku_id) as integer) as rnk,
       sku_id, s.sku_name, sum(amount) as order_amount, cast(sum(coalesce(sku_num, 0)) as bigint) as unit_ct
from current_lines left join dim_sku_info s on s.id = sku_id
where sku_id is not null and ts is not null
group by dt, category3_id, sku_id, s.sku_name
qualify rnk <= 3
