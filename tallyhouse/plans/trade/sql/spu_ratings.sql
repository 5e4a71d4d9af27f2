with comments as (
    select change_type, $text(data.spu_id) as spu_id, $text(data.appraise) as appraise
    from shop_changes
    where source_table = 'comment_info' and change_type in ('insert', 'update', 'delete') and id is not null
    qualify row_number() over (partition by id order by seq desc) = 1
)
select spu_id, spu_name, count(*) as comment_ct, count(*) filter (appraise = '1201') as good_ct,
       count(*) filter (appraise = '1202') as middling_ct, count(*) filter (appraise = '1203') as bad_ct,
       good_ct / nullif(good_ct + middling_ct + bad_ct, 0) as good_rate
from comments left join dim_spu_info on id = spu_id
where change_type != 'delete' and spu_id is not null
group by spu_id, spu_name
