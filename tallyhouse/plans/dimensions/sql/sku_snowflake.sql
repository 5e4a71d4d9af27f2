select s.id as sku_id, s.sku_name, s.price, s.spu_id, p.spu_name, s.tm_id as trademark_id,
       t.tm_name as trademark_name, s.category3_id, c3.category_name as category3_name,
       c3.parent_id as category2_id, c2.category_name as category2_name,
       c2.parent_id as category1_id, c1.category_name as category1_name
from dim_sku_info s
left join dim_spu_info p on p.id = s.spu_id
left join dim_base_trademark t on t.id = s.tm_id
left join dim_base_category c3 on c3.category_level = 3 and c3.id = s.category3_id
left join dim_base_category c2 on c2.category_level = 2 and c2.id = c3.parent_id
left join dim_base_category c1 on c1.category_level = 1 and c1.id = c2.parent_id
