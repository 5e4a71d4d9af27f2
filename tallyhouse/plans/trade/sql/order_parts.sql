-- The shop's inserts of lines, orders, activities and coupons, with the fields of all four.
select seq, source_table, id, $text(data.order_id) as order_id, $text(data.order_detail_id) as line_id,
       $text(data.sku_id) as sku_id, $text(data.user_id) as user_id, $text(data.province_id) as province_id,
       $text(data.activity_id) as activity_id, $text(data.activity_rule_id) as activity_rule_id,
       $text(data.coupon_id) as coupon_id, $text(data.sku_name) as sku_name,
       $amount(data.order_price) as order_price, $integer(data.sku_num) as sku_num,
       $text(data.create_time) as create_time, $amount(data.split_total_amount) as split_total_amount,
       $amount(data.split_activity_amount) as split_activity_amount,
       $amount(data.split_coupon_amount) as split_coupon_amount, ts
from shop_changes
where change_type = 'insert' and starts_with(source_table, 'order_')
