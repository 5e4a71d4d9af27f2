select seq, dt, ts, mid, uid, sid, vc, ch, ar, is_new, page_id, last_page_id, item_type, item, during_time,
       last_page_id is null as is_entry, row_number() over (partition by mid, dt order by ts, seq) = 1 as first_of_day
from repaired_logs
where not has_start
