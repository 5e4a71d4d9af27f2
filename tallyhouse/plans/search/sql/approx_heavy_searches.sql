select phrase, count(*) as search_ct, cast(sum(count(*)) over () as bigint) as total_ct
from (select trim(lower(item), ' ') as phrase from searches)
where phrase != ''
group by phrase
qualify search_ct * 200 >= total_ct
