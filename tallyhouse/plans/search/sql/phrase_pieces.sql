-- The pieces of every distinct phrase, found by walking each run from the left.
with recursive runs as (
    select phrase, unnest(found) as rest, generate_subscripts(found, 1) as run_no
    from (select distinct phrase,
                 regexp_extract_all(regexp_replace(lower(phrase), '[\x{4e00}-\x{9fff}]+', ' \0 ', 'g'),
                                    '[\pL\pN]+') as found
          from searches)
), walk as (
    select phrase, run_no, 0 as piece_no, '' as piece, rest from runs
    union all
    select phrase, run_no, piece_no + 1, left(rest, taken), substr(rest, taken + 1)
    from (select *,
                 case when unicode(rest) between 19968 and 40959
                      then (select greatest(max(length(word)), 1) from keyword_dict where starts_with(rest, word))
                      else length(rest) end as taken
          from walk
          where rest != '')
)
select phrase, run_no, piece_no, piece from walk where piece_no > 0
