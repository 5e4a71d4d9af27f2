select id, $text(data.login_name) as login_name, $text(data.nick_name) as nick_name, $text(data.email) as email,
       $text(data.user_level) as user_level, $text(data.create_time) as create_time,
       $text(data.operate_time) as operate_time, seq as last_seq
from shop_changes
where source_table = 'user_info' and id is not null
  and change_type in ('insert', 'bootstrap-insert', 'update', 'delete')
qualify row_number() over (partition by id order by seq desc) = 1 and change_type != 'delete'
