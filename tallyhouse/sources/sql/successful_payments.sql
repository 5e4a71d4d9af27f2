select seq, ts, id, $text(data.order_id) as order_id, $text(data.user_id) as user_id,
       $text(data.payment_type) as payment_type, $text(data.callback_time) as callback_time
from shop_changes
where source_table = 'payment_info' and change_type = 'update' and ts is not null
  and $text(old.payment_status) is not null and $text(data.payment_status) = '1602'
