select *, $day(ts) as dt
from log_messages
where mid is not null and ts is not null and (has_page or has_start)
