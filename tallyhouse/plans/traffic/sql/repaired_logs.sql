with dated as (
    select *, first(case when is_new = '1' then dt else dt - 1 end) over (partition by mid order by ts, seq) as first_dt
    from valid_logs
)
select * replace (case when is_new = '1' and dt != first_dt then '0' else is_new end as is_new), is_new as claimed
from dated
