select *, item as phrase from page_views where last_page_id = 'search' and item_type = 'keyword' and item is not null
