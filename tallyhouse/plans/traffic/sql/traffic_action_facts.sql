with actions as (
    select seq, mid, uid, sid, page_id, ts, unnest(items) as doc, generate_subscripts(items, 1) as place
    from (select *, $list(actions) as items from page_views)
)
select seq, cast(place as integer) as pos, mid, uid, sid, page_id, $text(action_id) as action_id,
       $text(item_type) as item_type, $text(item) as item, ts as page_ts,
       case when $integer(ts) between 0 and 4102444799999 then $integer(ts) end as action_ts,
       action_ts - ts as after_ms
from actions
