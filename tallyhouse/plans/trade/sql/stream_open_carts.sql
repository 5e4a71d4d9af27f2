with items as (
    select change_type, $text(data.user_id) as user_id, $text(data.is_ordered) as is_ordered,
           coalesce($integer(data.sku_num), 0) as units, coalesce($amount(data.cart_price), 0) as price
    from shop_changes
    where source_table = 'cart_info' and change_type in ('insert', 'update', 'delete') and id is not null
    qualify row_number() over (partition by id order by seq desc) = 1
)
select user_id, count(*) as item_ct, cast(sum(units) as bigint) as unit_ct, sum(price * units) as cart_amount
from items
where change_type != 'delete' and user_id is not null and is_ordered = '0'
group by user_id
