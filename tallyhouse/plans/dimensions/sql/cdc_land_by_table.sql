select seq, source_table, change_type, ts, $day(ts * 1000) as dt, id as row_id,
       cast((select count(*) from change_cells f where f.seq = c.seq) as integer) as filled_ct,
       coalesce(array_to_string(list_sort(json_keys($object(old))), ','), '') as changed_fields
from shop_changes c
where len(json_keys(data)) > 0 and coalesce(change_type, '') not in ('bootstrap-start', 'bootstrap-complete')
