with gaps as (
    select *, ts - lag(ts) over (partition by mid order by ts, seq) as gap from page_views
), numbered as (
    select *, count(*) filter (gap > 1800000) over (partition by mid order by ts, seq) as visit_no from gaps
)
select mid, min(ts) as start_ts, max(ts) as end_ts, count(*) as pv_ct, count(distinct uid) as user_ct,
       cast(sum(coalesce(during_time, 0)) as bigint) as dur_sum
from numbered
group by mid, visit_no
