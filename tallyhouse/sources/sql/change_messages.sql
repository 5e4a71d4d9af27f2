-- Every message of the change log with its envelope; doc is null unless it is a record.
select *,
       case when $integer(ts) between 0 and 4102444799 then $integer(ts) end as ts,
       $text(database) as db, $text(table) as source_table, $text(type) as change_type,
       $object(data) as data, $text(data.id) as id
from (select *, case when json_valid(payload) and regexp_matches(payload, '^\s*[{]') then payload end as doc
      from topic_db)
