select *, $day(ts * 1000) as dt, coalesce(split_total_amount, 0) as amount
from line_messages
where payload is null or doc is not null
qualify row_number() over (partition by msg_key order by seq desc) = 1 and payload is not null
