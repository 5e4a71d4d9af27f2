select * from change_messages where db = 'shop'
