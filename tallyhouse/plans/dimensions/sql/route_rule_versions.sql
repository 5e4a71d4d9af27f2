with versions as (
    select *, lead(rule_seq) over w as next_seq, lead(op) over w as next_op, lead(effective) over w as ended
    from rule_events
    window w as (partition by layer, source_table, source_type order by turn)
)
select layer, rule_seq, v.source_table, source_type, sink_table, sink_columns, next_seq, next_op,
       count(*) filter (c.data is not null and (layer = 'dim' or c.change_type = source_type)
                        and c.seq >= effective and (ended is null or c.seq < ended)) as change_ct
from versions v
left join change_messages c on c.source_table = v.source_table
where op is distinct from 'd'
group by all
