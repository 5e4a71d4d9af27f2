select dt, ch, count(*) as pv_ct, count(distinct mid) as uv_ct,
       if(max(max(arrived_at)) over (partition by dt) >= timestamptz '2024-03-10 12:00:00+08', 2, 1) as load_no
from page_views
group by dt, ch
