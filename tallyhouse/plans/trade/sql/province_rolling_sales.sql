with lines as (
    select * from current_lines where province_id is not null and ts is not null
), periods as (
    select distinct dt, unnest([1, 7, 30]) as recent_days from lines
)
select r.dt, r.recent_days, province_id, province_name, count(distinct order_id) as order_ct,
       count(distinct user_id) as buyer_ct, sum(amount) as order_amount
from periods r
join lines l on l.dt <= r.dt and l.dt > r.dt - r.recent_days
left join dim_base_province p on p.id = province_id
group by all
