with versions as (
    select seq, id, sku_id, ts,
           cast(coalesce(order_price * sku_num, 0) as decimal(38, 2)) as original,
           cast(coalesce(split_activity_amount, 0) as decimal(38, 2)) as activity,
           cast(coalesce(split_coupon_amount, 0) as decimal(38, 2)) as coupon,
           cast(coalesce(split_total_amount, 0) as decimal(38, 2)) as total
    from line_messages
    where id is not null and sku_id is not null and ts is not null
)
select seq, id, sku_id, ts, cast(row_number() over w as integer) as version_no,
       original - lag(original, 1, 0) over w as original_delta, activity - lag(activity, 1, 0) over w as activity_delta,
       coupon - lag(coupon, 1, 0) over w as coupon_delta, total - lag(total, 1, 0) over w as order_delta
from versions
window w as (partition by id order by ts, seq)
