with starts as (
    select *, last_page_id is null or row_number() over (partition by mid order by ts, seq) = 1 as opens
    from distinct_views
), numbered as (
    select *, count(*) filter (opens) over (partition by mid order by ts, seq) as session_no from starts
)
select mid, session_no, min(ts) as start_ts, max(ts) as end_ts, first(page_id order by ts, seq) as entry_page,
       last(page_id order by ts, seq) as exit_page, count(*) as pv_ct,
       cast(sum(coalesce(during_time, 0)) as bigint) as dur_sum
from numbered
group by all
