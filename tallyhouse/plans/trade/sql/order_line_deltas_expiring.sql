with versions as (
    select id, seq, arrived_at, coalesce(split_total_amount, 0) as amount,
           epoch_us(arrived_at) - lag(epoch_us(arrived_at)) over w < 30000000 as remembered,
           lag(coalesce(split_total_amount, 0)) over w as earlier
    from line_messages
    where id is not null and ts is not null
    window w as (partition by id order by arrived_at, seq)
)
select id, count(*) as version_ct, count(*) filter (not remembered) as expired_ct,
       sum(amount - if(remembered, earlier, 0)) as counted_amount,
       cast(last(amount order by arrived_at, seq) as decimal(38, 2)) as last_amount,
       counted_amount - last_amount as excess_amount
from versions
group by id
