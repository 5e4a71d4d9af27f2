select seq,
       case when payload is null then 'null_payload'
            when doc is null then 'not_object'
            when db is distinct from 'shop' then 'other_database'
            when change_type in ('bootstrap-start', 'bootstrap-complete') then 'bootstrap_marker'
            when data is null or len(json_keys(data)) = 0 then 'no_data' end as reason,
       source_table, payload
from change_messages
where reason is not null
