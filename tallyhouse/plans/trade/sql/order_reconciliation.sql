with latest as (
    select source_table, id, $text(data.order_id) as order_id, $text(data.payment_status) as status,
           coalesce($amount(data.total_amount), 0) as total, coalesce($amount(data.split_total_amount), 0) as split
    from shop_changes
    where change_type in ('insert', 'update', 'delete') and id is not null
    qualify row_number() over (partition by source_table, id order by seq desc) = 1 and change_type != 'delete'
), headers as (
    select id as order_id, total from latest where source_table = 'order_info'
), lines as (
    select order_id, count(*) as n, sum(split) as total from latest where source_table = 'order_detail' group by all
), payments as (
    select order_id, count(*) as n, sum(total) as total
    from latest where source_table = 'payment_info' and status = '1602' group by all
)
select order_id, h.total as header_amount, coalesce(l.n, 0) as line_ct, coalesce(l.total, 0) as line_amount,
       coalesce(p.n, 0) as payment_ct, coalesce(p.total, 0) as paid_amount,
       case when h.total is null then 'no_header' when l.n is null then 'no_lines'
            when l.total != h.total then 'lines_differ' when p.n is null then 'unpaid' when p.n > 1 then 'paid_twice'
            when p.total != h.total then 'payment_differs' else 'ok' end as verdict
from headers h full join lines l using (order_id) full join payments p using (order_id)
where order_id is not null
