select sink_table,
       arg_max(op is distinct from 'd', turn) as present,
       count(*) filter (op = 'u') as reset_ct,
       count(*) filter (op = 'd') as drop_ct,
       (select count(distinct row_key) from dim_sync s where s.sink_table = e.sink_table) as row_ct
from rule_events e
where layer = 'dim'
group by sink_table
