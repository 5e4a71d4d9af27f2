select l.id, l.order_id, l.sku_id, l.split_total_amount, p.id as payment_id, p.user_id,
       p.payment_type as payment_type_code, d.dic_name as payment_type_name, p.ts as payment_ts,
       p.ts - l.ts as wait_seconds
from dwd_order_detail l
join successful_payments p on p.order_id = l.order_id and p.ts - l.ts between -5 and 900
left join dim_base_dic d on d.dic_code = p.payment_type
qualify row_number() over (partition by l.id order by p.seq desc) = 1
