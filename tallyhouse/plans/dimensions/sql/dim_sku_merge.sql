select id, arg_max(sku_name, seq) as sku_name, arg_max(spu_id, seq) as spu_id, arg_max(tm_id, seq) as tm_id,
       arg_max(category3_id, seq) as category3_id, arg_max(price, seq) as price, arg_max(is_sale, seq) as is_sale,
       arg_max(sku_desc, seq) as sku_desc
from sku_history w
where not exists (select 1 from sku_history d where d.id = w.id and d.deleted and d.seq >= w.seq)
group by id
