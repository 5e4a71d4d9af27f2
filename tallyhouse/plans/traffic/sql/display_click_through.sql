with views as (
    select page_id, $list(displays) as items, lead(page_id) over w as next_page, lead(item) over w as next_item
    from distinct_views
    where sid is not null
    window w as (partition by mid, sid order by ts, seq)
), impressions as (
    select page_id, $integer(pos_id) as pos_id, next_page = 'good_detail' and next_item = $text(item) as clicked
    from (select *, unnest(items) as doc from views)
    where $text(item_type) = 'sku_id' and $text(item) is not null
)
select page_id, pos_id, count(*) as impression_ct, count(*) filter (clicked) as click_ct,
       click_ct / impression_ct as click_rate
from impressions
group by page_id, pos_id
