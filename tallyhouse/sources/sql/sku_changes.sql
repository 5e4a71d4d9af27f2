select seq, ts, change_type = 'delete' as deleted, id, $text(data.sku_name) as sku_name,
       $text(data.spu_id) as spu_id, $text(data.tm_id) as tm_id, $text(data.category3_id) as category3_id,
       $amount(data.price) as price, $text(data.is_sale) as is_sale, $text(data.sku_desc) as sku_desc
from shop_changes
where source_table = 'sku_info' and id is not null
  and change_type in ('insert', 'update', 'delete', 'bootstrap-insert')
