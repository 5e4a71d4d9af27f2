with audiences as (
    select item, uid, count(*) over (partition by item) as size
    from (select distinct item, uid from product_views where uid is not null)
)
select a.item as sku_a, b.item as sku_b, count(*) as shared_ct, shared_ct / (a.size + b.size - shared_ct) as similarity
from audiences a join audiences b on a.uid = b.uid and a.item < b.item
where a.size >= 5 and b.size >= 5
group by a.item, b.item, a.size, b.size
having 10 * shared_ct >= 3 * (a.size + b.size - shared_ct)
