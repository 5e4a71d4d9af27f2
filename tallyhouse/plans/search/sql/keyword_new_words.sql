with letters as (
    select *, piece_no - row_number() over (partition by phrase, run_no order by piece_no) as stretch
    from phrase_pieces
    where length(piece) = 1 and unicode(piece) between 19968 and 40959
), candidates as (
    select phrase, string_agg(piece, '' order by piece_no) as candidate
    from letters
    group by phrase, run_no, stretch
    having count(*) > 1
)
select candidate, count(*) as occurrence_ct, count(distinct phrase) as phrase_ct, count(distinct mid) as device_ct
from candidates join searches using (phrase)
group by candidate
having device_ct >= 3
