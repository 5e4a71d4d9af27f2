with elements as (
    select kind, seq, mid, is_new, ts, unnest(items) as doc, generate_subscripts(items, 1) as pos
    from (select *, 'display' as kind, $list(displays) as items from repaired_logs
          union all
          select *, 'action', $list(actions) from repaired_logs)
    where not has_start
)
select 'err' as kind, seq, 0 as pos, mid, is_new, ts, $text(err.error_code) as detail from repaired_logs where has_err
union all
select 'start', seq, 0, mid, is_new, ts, $text(start.entry) from repaired_logs where has_start
union all
select 'page', seq, 0, mid, is_new, ts, page_id from repaired_logs where not has_start
union all
select kind, seq, cast(pos as integer), mid, is_new, ts, if(kind = 'display', $text(item), $text(action_id))
from elements
