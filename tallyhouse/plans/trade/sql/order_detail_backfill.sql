with lines as (
    select * from order_parts
    where source_table = 'order_detail' and id is not null
    qualify row_number() over (partition by id order by seq desc) = 1
)
select l.id, l.order_id, l.sku_id, o.user_id, o.province_id, a.activity_id, a.activity_rule_id, c.coupon_id,
       l.sku_name, l.order_price, l.sku_num, l.create_time, l.split_total_amount, l.split_activity_amount,
       l.split_coupon_amount, l.ts
from lines l
join order_parts o on o.source_table = 'order_info' and o.id = l.order_id
left join order_parts a on a.source_table = 'order_detail_activity' and a.line_id = l.id
left join order_parts c on c.source_table = 'order_detail_coupon' and c.line_id = l.id
qualify row_number() over (partition by l.id order by o.seq desc, a.seq desc, c.seq desc) = 1
