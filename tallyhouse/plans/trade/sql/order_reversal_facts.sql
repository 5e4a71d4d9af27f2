with events as (select * from shop_changes where id is not null and ts is not null),
cancelled as (
    select id as order_id, arg_min(ts, seq) as ts from events
    where source_table = 'order_info' and change_type = 'update'
      and $text(old.order_status) is not null and $text(data.order_status) = '1003'
    group by id
), placed as (
    select id as order_id, $text(data.province_id) as province_id from events
    where source_table = 'order_info' and change_type = 'insert'
    qualify row_number() over (partition by id order by seq desc) = 1
), refunds as (
    select id, $text(data.order_id) as order_id, $text(data.sku_id) as sku_id, $text(data.user_id) as user_id,
           $integer(data.refund_num) as sku_num, $amount(data.refund_amount) as amount, ts
    from events where source_table = 'order_refund_info' and change_type = 'insert'
    qualify row_number() over (partition by id order by seq) = 1
)
select 'cancel' as kind, id, order_id, sku_id, user_id, province_id, sku_num, split_total_amount as amount, c.ts
from dwd_order_detail join cancelled c using (order_id)
union all
select 'refund', id, order_id, sku_id, user_id, province_id, sku_num, amount, ts
from refunds left join placed using (order_id)
