-- The changes that reach a dimension table, with the row they concern and the fields their rule lists.
with ruled as (
    select c.seq, c.change_type, r.op, r.sink_table, r.sink_row_key, string_split(r.sink_columns, ',') as listed
    from shop_changes c
    join rule_events r on r.layer = 'dim' and r.source_table = c.source_table and r.effective <= c.seq
    where coalesce(c.change_type, '') not in ('bootstrap-start', 'bootstrap-complete')
    qualify row_number() over (partition by c.seq order by r.turn desc) = 1
)
select c.*, k.field_value as row_key
from ruled c
join change_cells k on k.seq = c.seq and k.field = c.sink_row_key and list_contains(c.listed, k.field)
where c.op is distinct from 'd'
  and (select arg_max(e.op is distinct from 'd', e.turn) from rule_events e
       where e.layer = 'dim' and e.sink_table = c.sink_table and e.effective <= c.seq)
