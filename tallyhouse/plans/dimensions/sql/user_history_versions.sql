with records as (
    select id, ts, seq, change_type = 'delete' as deleted, $text(data.nick_name) as nick_name,
           $text(data.email) as email, $text(data.user_level) as user_level
    from shop_changes
    where source_table = 'user_info' and id is not null and ts is not null
      and change_type in ('insert', 'bootstrap-insert', 'update', 'delete')
    qualify row_number() over (partition by payload order by seq) = 1
), borders as (
    select * from records
    window w as (partition by id order by ts, seq)
    qualify deleted or lag(deleted, 1, true) over w or nick_name is distinct from lag(nick_name) over w
         or email is distinct from lag(email) over w or user_level is distinct from lag(user_level) over w
)
select id as user_id, cast(count(*) filter (not deleted) over w as integer) as version_no,
       nick_name, email, user_level, ts as valid_from, lead(ts) over w as valid_to
from borders
window w as (partition by id order by ts, seq)
qualify not deleted
