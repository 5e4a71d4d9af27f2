with writes as (
    select *, min(case when deleted then seq end) over (partition by id order by seq desc) as deleted_at
    from sku_history
), lines as (
    select seq, id, $text(data.sku_id) as sku_id
    from shop_changes
    where source_table = 'order_detail' and change_type = 'insert'
)
select l.seq, l.id, l.sku_id, arg_max(sku_name, w.seq) as sku_name, arg_max(tm_id, w.seq) as tm_id,
       arg_max(category3_id, w.seq) as category3_id, arg_max(price, w.seq) as price
from lines l
left join writes w on w.id = l.sku_id and w.seq < l.seq and coalesce(w.deleted_at, 9223372036854775807) > l.seq
group by all
