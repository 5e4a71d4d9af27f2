select *, progress_ts - window_end_ts as late_ms
from (select seq, mid, ts, ts // 10000 * 10000 + 10000 as window_end_ts,
             max(ts) over (order by seq rows between unbounded preceding and 1 preceding) - 5000 as progress_ts
      from page_views)
where progress_ts >= window_end_ts
