with logs as (
    select distinct payload, dt, vc, mid, has_err, $text(err.error_code) as error_code from valid_logs
)
select dt, vc, count(*) as log_ct, count(*) filter (has_err) as err_ct, count(distinct mid) as device_ct,
       count(distinct mid) filter (has_err) as err_device_ct, err_ct / log_ct as err_rate,
       first(error_code order by code_ct desc, error_code) as top_error_code
from (select *, count(error_code) over (partition by dt, vc, error_code) as code_ct from logs)
group by dt, vc
