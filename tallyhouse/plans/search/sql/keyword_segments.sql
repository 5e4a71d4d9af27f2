select phrase, cast(count(piece) over (partition by phrase order by run_no, piece_no) as integer) as pos,
       piece as keyword, search_ct
from (select phrase, count(*) as search_ct from searches group by phrase)
left join phrase_pieces using (phrase)
