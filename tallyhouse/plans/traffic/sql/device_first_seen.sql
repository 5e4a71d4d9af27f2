select mid, first_dt, min(ts) as first_ts, first(ch order by ts, seq) as first_ch, max(ts) as last_ts,
       count(*) as log_ct, count(*) filter (is_new != claimed) as repaired_ct
from repaired_logs
group by all
