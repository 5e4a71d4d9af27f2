select promo_kind, promo_id, count(*) as line_ct, count(distinct order_id) as order_ct,
       sum(coalesce(order_price * sku_num, 0)) as original_amount, sum(coalesce(reduction, 0)) as reduce_amount,
       cast(reduce_amount as double) / cast(nullif(original_amount, 0) as double) as subsidy_rate
from (select *, 'activity' as promo_kind, activity_id as promo_id, split_activity_amount as reduction from current_lines
      union all
      select *, 'coupon', coupon_id, split_coupon_amount from current_lines)
where promo_id is not null
group by promo_kind, promo_id
