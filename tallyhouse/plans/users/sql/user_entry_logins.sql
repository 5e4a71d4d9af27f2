with logins as (
    select uid, dt, ts as login_ts, mid, ch
    from page_views
    where uid is not null and coalesce(last_page_id, 'login') = 'login'
    qualify row_number() over (partition by uid, dt order by ts, seq) = 1
)
select *, coalesce(epoch_ms(login_ts + 28800000) > prev_dt + interval 7 day, false) as is_back
from (select *, lag(dt) over (partition by uid order by dt) as prev_dt from logins)
