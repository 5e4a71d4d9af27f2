select id as order_id, last($text(data.user_id) order by ts, seq) as user_id,
       last($amount(data.total_amount) order by ts, seq) as total_amount, last(status order by ts, seq) as order_status,
       min(ts) filter (change_type = 'insert') as placed_ts, min(ts) filter (status = '1002') as paid_ts,
       min(ts) filter (status = '1003') as cancelled_ts, min(ts) filter (status = '1004') as received_ts,
       min(ts) filter (status = '1005') as refunded_ts, paid_ts - placed_ts as pay_seconds,
       received_ts - paid_ts as delivery_seconds
from (select *, $text(data.order_status) as status from shop_changes)
where source_table = 'order_info' and change_type in ('insert', 'update') and id is not null and ts is not null
group by id
