-- Every message of the behaviour log with its fields; doc is null unless it is a record.
select *,
       case when $integer(ts) between 0 and 4102444799999 then $integer(ts) end as ts,
       $text(common.mid) as mid, $text(common.uid) as uid, $text(common.sid) as sid, $text(common.vc) as vc,
       $text(common.ch) as ch, $text(common.ar) as ar, $text(common.md) as md, $text(common.is_new) as is_new,
       $text(page.page_id) as page_id, $text(page.last_page_id) as last_page_id,
       $text(page.item_type) as item_type, $text(page.item) as item, $integer(page.during_time) as during_time,
       $object(page) is not null as has_page, $object(start) is not null as has_start,
       $object(err) is not null as has_err
from (select *, case when json_valid(payload) and regexp_matches(payload, '^\s*[{]') then payload end as doc
      from topic_log)
