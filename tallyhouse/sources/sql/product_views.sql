select * from page_views where page_id = 'good_detail' and item_type = 'sku_id' and item is not null
