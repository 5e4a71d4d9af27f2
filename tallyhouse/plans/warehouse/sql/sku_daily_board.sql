with shown as (
    select 'display' as kind, ts, mid, unnest($list(displays)) as doc from page_views
    union all select 'action', ts, mid, unnest($list(actions)) from page_views
    union all select 'view', ts, mid, $object(page) from page_views where page_id = 'good_detail'
), facts as (
    select kind, ts, $text(item) as sku_id, mid as party, null as amount from shown
    where $text(item_type) = 'sku_id' and (kind != 'action' or $text(action_id) = 'favor_add')
    union all select 'cart', ts * 1000, sku_id, null, null from dwd_cart_add
    union all select 'order', ts * 1000, sku_id, order_id, split_total_amount from dwd_order_detail
    union all select kind, ts * 1000, sku_id, null, amount from order_reversal_facts
)
select $day(ts) as dt, sku_id, sku_name,
       count(*) filter (kind = 'display') as display_ct,
       count(*) filter (kind = 'view') as view_ct,
       count(distinct party) filter (kind = 'view') as device_ct,
       count(*) filter (kind = 'action') as favor_ct,
       count(*) filter (kind = 'cart') as cart_add_ct,
       count(distinct party) filter (kind = 'order') as order_ct,
       coalesce(sum(amount) filter (kind = 'order'), 0) as order_amount,
       coalesce(sum(amount) filter (kind = 'cancel'), 0) as cancel_amount,
       coalesce(sum(amount) filter (kind = 'refund'), 0) as refund_amount,
       coalesce(sum(if(kind = 'order', amount, -amount)), 0) as net_amount
from facts left join dim_sku_info on id = sku_id
where ts is not null and sku_id is not null
group by all
