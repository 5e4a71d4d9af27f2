select l.msg_key as line_id, l.sku_id, l.ts, l.order_price,
       case when c.seq is null then s.price when not c.deleted then c.price end as list_price,
       c.ts as price_ts, cast(l.order_price - list_price as decimal(38, 2)) as price_gap
from current_lines l
left join sku_changes c on c.id = l.sku_id and c.ts <= l.ts
left join dim_sku_info s on s.id = l.sku_id
where l.sku_id is not null and l.ts is not null
qualify row_number() over (partition by l.msg_key order by c.ts desc, c.seq desc) = 1
