with deltas as (
    select $window(ts * 1000), user_id,
           coalesce(split_total_amount, 0)
           - coalesce(lag(split_total_amount) over (partition by id order by ts, seq), 0) as delta
    from line_messages
    where id is not null and ts is not null
)
select distinct stt, edt, cur_date, sum(delta) over (partition by stt) as order_amount,
       sum(delta) over w as day_amount, count(distinct user_id) over w as day_buyer_ct
from deltas
window w as (partition by cur_date order by stt)
