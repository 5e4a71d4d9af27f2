select id as order_id, $text(data.user_id) as user_id, ts as order_ts, $amount(data.total_amount) as total_amount
from shop_changes
where source_table = 'order_info' and change_type = 'insert' and id is not null and ts is not null
qualify row_number() over (partition by id order by seq) = 1
