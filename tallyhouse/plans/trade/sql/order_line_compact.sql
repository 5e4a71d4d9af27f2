select msg_key as line_id, order_id, sku_id, user_id, province_id, activity_id, activity_rule_id, coupon_id, sku_name,
       order_price, sku_num, create_time, split_total_amount, split_activity_amount, split_coupon_amount, ts,
       seq as last_seq
from current_lines
