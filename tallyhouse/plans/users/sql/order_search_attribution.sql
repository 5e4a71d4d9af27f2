select order_id, user_id, order_ts, total_amount, phrase, s.ts as search_ts, ch
from placed_orders
left join searches s on s.uid = user_id and s.ts // 1000 between order_ts - 86400 and order_ts
qualify row_number() over (partition by order_id order by s.ts desc, s.seq desc) = 1
