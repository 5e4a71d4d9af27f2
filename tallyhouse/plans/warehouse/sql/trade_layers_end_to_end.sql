select $day(l.ts * 1000) as dt, s.tm_id as trademark_id, t.tm_name as trademark_name, count(*) as line_ct,
       count(distinct l.order_id) as order_ct, sum(coalesce(l.split_total_amount, 0)) as order_amount,
       sum(coalesce(p.split_total_amount, 0)) as paid_amount
from dwd_order_detail l
left join dwd_payment_success p on p.id = l.id
left join dim_sku_merge s on s.id = l.sku_id
left join dim_base_trademark t on t.id = s.tm_id
group by all
