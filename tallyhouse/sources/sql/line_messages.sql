-- Every message of the order line changelog with its fields; doc is null unless it is a record.
select *,
       $text(id) as id, $text(order_id) as order_id, $text(sku_id) as sku_id, $text(user_id) as user_id,
       $text(province_id) as province_id, $text(activity_id) as activity_id,
       $text(activity_rule_id) as activity_rule_id, $text(coupon_id) as coupon_id, $text(sku_name) as sku_name,
       $amount(order_price) as order_price, $integer(sku_num) as sku_num, $text(create_time) as create_time,
       $amount(split_total_amount) as split_total_amount, $amount(split_activity_amount) as split_activity_amount,
       $amount(split_coupon_amount) as split_coupon_amount,
       case when $integer(ts) between 0 and 4102444799 then $integer(ts) end as ts
from (select *, case when json_valid(payload) and regexp_matches(payload, '^\s*[{]') then payload end as doc
      from order_line_log)
