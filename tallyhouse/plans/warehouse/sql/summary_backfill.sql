select summary, cur_date, count(*) as row_ct, count(distinct stt) as window_ct
from (select 'dws_keyword_window' as summary, cur_date, stt from dws_keyword_window
      union all select 'dws_traffic_window', cur_date, stt from dws_traffic_window
      union all select 'dws_home_detail_window', cur_date, stt from dws_home_detail_window
      union all select 'dws_user_login_window', cur_date, stt from dws_user_login_window
      union all select 'dws_user_register_window', cur_date, stt from dws_user_register_window
      union all select 'dws_cart_add_uu_window', cur_date, stt from dws_cart_add_uu_window
      union all select 'dws_sku_order_window', cur_date, stt from dws_sku_order_window
      union all select 'dws_province_order_window', cur_date, stt from dws_province_order_window)
group by all
