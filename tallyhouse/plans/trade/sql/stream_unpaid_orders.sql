select order_id, user_id, total_amount, order_ts, order_ts + 900 as deadline_ts
from placed_orders o
where not exists (select 1 from successful_payments p
                  where p.order_id = o.order_id and p.ts - o.order_ts between -5 and 900)
