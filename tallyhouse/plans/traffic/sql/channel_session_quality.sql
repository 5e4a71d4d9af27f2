with sessions as (
    select mid, min(dt) as dt, first(ch order by ts, seq) as ch, count(*) as pages,
           sum(coalesce(during_time, 0)) as dwell
    from distinct_views
    where sid is not null
    group by mid, sid
)
select dt, ch, count(*) as session_ct, count(distinct mid) as device_ct, count(*) filter (pages = 1) as bounce_ct,
       avg(pages) as avg_pages, avg(dwell) as avg_dur_ms, bounce_ct / session_ct as bounce_rate
from sessions
group by dt, ch
