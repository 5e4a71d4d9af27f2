select province_id, province_name, count(*) as line_ct, sum(amount) as order_amount
from current_lines left join dim_base_province p on p.id = province_id
group by all
