with recursive contents as (
    select distinct order_id, sku_id from current_lines where order_id is not null and sku_id is not null
), skus as (
    select sku_id, list(order_id) as baskets, (select count(distinct order_id) from contents) as n
    from contents
    group by sku_id
    having count(*) >= 3
), grown as (
    select [sku_id] as ids, baskets, len(baskets) / n as expected, n from skus
    union all
    select list_append(g.ids, s.sku_id), list(c.order_id), g.expected * len(s.baskets) / g.n, g.n
    from (select ids, expected, n, unnest(baskets) as order_id from grown) g
    join contents c on c.order_id = g.order_id and c.sku_id > g.ids[-1]
    join skus s on s.sku_id = c.sku_id
    group by all
    having count(*) >= greatest(3, ceil(g.n / 10000))
)
select array_to_string(ids, ',') as sku_ids, cast(len(ids) as integer) as sku_ct, len(baskets) as order_ct,
       len(baskets) / n / expected as lift
from grown
where len(ids) > 1
