select cast(3 - grouping(category1_id) - grouping(category2_id) - grouping(category3_id) as integer) as depth,
       category1_id, category2_id, category3_id, count(*) as line_ct, count(distinct order_id) as order_ct,
       count(distinct user_id) as buyer_ct, sum(amount) as order_amount
from current_lines left join sku_snowflake using (sku_id)
group by rollup (category1_id, category2_id, category3_id)
having line_ct > 0
