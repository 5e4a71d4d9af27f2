-- The fact is computed anew after every message that concerns the line.
with lines as (
    select * from order_parts where source_table = 'order_detail' and id is not null
), moments as (
    select id, seq from lines
    union select l.id, o.seq from lines l join order_parts o on o.source_table = 'order_info' and o.id = l.order_id
    union select line_id, seq from order_parts where line_id is not null
), states as (
    select m.id, m.seq, o.user_id, o.province_id, a.activity_id, c.coupon_id, l.split_total_amount
    from moments m
    join lines l on l.id = m.id and l.seq <= m.seq
    join order_parts o on o.source_table = 'order_info' and o.id = l.order_id
         and o.ts between l.ts - 5 and l.ts + 5 and o.seq <= m.seq
    left join order_parts a on a.source_table = 'order_detail_activity' and a.line_id = l.id
         and a.ts between l.ts - 5 and l.ts + 5 and a.seq <= m.seq
    left join order_parts c on c.source_table = 'order_detail_coupon' and c.line_id = l.id
         and c.ts between l.ts - 5 and l.ts + 5 and c.seq <= m.seq
    qualify row_number() over (partition by m.id, m.seq order by l.seq desc, o.seq desc, a.seq desc, c.seq desc) = 1
), puts as (
    select * from states
    qualify row(user_id, province_id, activity_id, coupon_id, split_total_amount) is distinct from
            lag(row(user_id, province_id, activity_id, coupon_id, split_total_amount))
            over (partition by id order by seq)
)
select id, seq, 'put' as change_kind, * exclude (id, seq) from puts
union all by name
(select id, seq, 'tombstone' as change_kind from puts qualify row_number() over (partition by id order by seq) > 1)
