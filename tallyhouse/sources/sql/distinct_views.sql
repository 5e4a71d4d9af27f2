select * from page_views qualify row_number() over (partition by payload order by seq) = 1
