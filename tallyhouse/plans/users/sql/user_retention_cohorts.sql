with registrations as (
    select id, $text(data.create_time) as written, try_strptime(written, '%Y-%m-%d %H:%M:%S') as created
    from shop_changes
    where source_table = 'user_info' and change_type = 'insert' and id is not null
), members as (
    select id, cast(min(created) as date) as cohort_dt, count(*) over (partition by cohort_dt) as cohort_size
    from registrations
    where strftime(created, '%Y-%m-%d %H:%M:%S') = written and year(created) > 0
    group by id
)
select cohort_dt, cast(dt - cohort_dt as integer) as day_no, cohort_size, count(distinct uid) as active_ct,
       active_ct / cohort_size as retention
from members join page_views on uid = id and dt >= cohort_dt
group by cohort_dt, dt, cohort_size
