with tokens as (
    select dt, mid,
           unnest(regexp_extract_all(regexp_replace(lower(phrase), '[\x{4e00}-\x{9fff}]+', ' \0 ', 'g'),
                                     '[\pL\pN]+')) as keyword
    from searches
)
select dt, cast(row_number() over (partition by dt order by count(*) desc, keyword) as integer) as rnk, keyword,
       count(*) as keyword_count, count(distinct mid) as device_ct
from tokens
group by dt, keyword
qualify rnk <= 20
