with buyers as (
    select tm_id, count(distinct order_id) as order_ct
    from current_lines join dim_sku_info s on s.id = sku_id
    where tm_id is not null and user_id is not null and order_id is not null
    group by tm_id, user_id
)
select tm_id as trademark_id, tm_name as trademark_name, count(*) as buyer_ct,
       count(*) filter (order_ct >= 2) as repeat_buyer_ct, repeat_buyer_ct / buyer_ct as repurchase_rate
from buyers left join dim_base_trademark on id = tm_id
group by tm_id, tm_name
