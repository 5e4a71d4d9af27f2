with recursive steps as (
    select *, $day(ts * 1000) as dt
    from (select 1 as step, uid as user_id, ts // 1000 as ts from page_views where page_id = 'home'
          union all select 2, uid, ts // 1000 from page_views where page_id = 'good_detail'
          union all select 3, user_id, ts from dwd_cart_add
          union all select 4, $text(data.user_id), ts from shop_changes
                    where source_table = 'order_info' and change_type = 'insert'
          union all select 5, user_id, ts from successful_payments)
    where user_id is not null and ts is not null
), reached as (
    select user_id, dt, step, min(ts) as ts from steps where step = 1 group by all
    union all
    select e.user_id, e.dt, e.step, min(e.ts)
    from reached r join steps e on e.user_id = r.user_id and e.dt = r.dt and e.step = r.step + 1 and e.ts >= r.ts
    group by all
)
select dt, count(*) filter (step = 1) as home_ct, count(*) filter (step = 2) as detail_ct,
       count(*) filter (step = 3) as cart_ct, count(*) filter (step = 4) as order_ct,
       count(*) filter (step = 5) as pay_ct
from reached
group by dt
