select cast(cur_date as date) as dt, cast(coalesce(sum(columns(* exclude (cur_date))), 0) as bigint) as "\0"
from (select cur_date, pv_ct, uv_ct, if(is_new = '1', uv_ct, 0) as new_uv_ct, sv_ct, dur_sum from dws_traffic_window
      union all by name
      select cur_date, home_uv_ct, good_detail_uv_ct from dws_home_detail_window
      union all by name
      select cur_date, uu_ct, back_ct from dws_user_login_window
      union all by name
      select cur_date, keyword_count from dws_keyword_window)
group by cur_date
