select seq,
       case when payload is null then 'null_payload'
            when doc is null then 'not_object'
            when not has_page and not has_start then 'no_page_or_start'
            when mid is null then 'no_mid'
            when ts is null then 'no_ts' end as reason,
       payload
from log_messages
where reason is not null
