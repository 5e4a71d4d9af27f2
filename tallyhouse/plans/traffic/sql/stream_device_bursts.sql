select $window(ts), mid, count(*) as pv_ct, count(distinct item) as item_ct, count(distinct sid) as session_ct
from distinct_views
group by all
having pv_ct >= 15
