-- The order facts, each with the position of the record that it was made from.
select f.*, max(l.seq) as seq
from dwd_order_detail f
join order_parts l on l.source_table = 'order_detail' and (l.id, l.order_id, l.ts) = (f.id, f.order_id, f.ts)
group by all
