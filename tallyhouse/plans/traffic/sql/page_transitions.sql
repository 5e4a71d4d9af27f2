with moves as (
    select cast(row_number() over w as integer) as step_no, page_id as from_page, lead(page_id) over w as to_page
    from distinct_views
    where sid is not null and page_id is not null
    window w as (partition by mid, sid order by ts, seq)
)
select step_no, from_page, to_page, count(*) as move_ct,
       count(*) / sum(count(*)) over (partition by step_no, from_page) as share
from moves
group by step_no, from_page, to_page
