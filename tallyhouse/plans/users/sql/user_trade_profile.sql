with buyers as (
    select user_id, min(dt) as first_dt, max(dt) as last_dt, count(distinct order_id) as order_ct,
           count(distinct sku_id) as sku_ct, sum(amount) as order_amount
    from current_lines
    where user_id is not null and order_id is not null and ts is not null
    group by user_id
)
select *,
       cast(1 + 5 * (rank() over (order by last_dt) - 1) // count(*) over () as integer) as recency_score,
       cast(1 + 5 * (rank() over (order by order_ct) - 1) // count(*) over () as integer) as frequency_score,
       cast(1 + 5 * (rank() over (order by order_amount) - 1) // count(*) over () as integer) as money_score
from buyers
