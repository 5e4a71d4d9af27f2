select $window(ts), count(*) as pv_ct, count(*) filter (arrival_no = 1) as uv_ct
from (select ts, row_number() over (partition by mid, dt order by arrived_at, seq) as arrival_no from page_views)
group by all
