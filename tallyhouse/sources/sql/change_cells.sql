-- The non-null fields of each change's row.
select seq, field, json_extract_string(data, '/' || field) as field_value
from (select seq, data, unnest(json_keys(data)) as field from change_messages)
where json_type(data, '/' || field) not in ('OBJECT', 'ARRAY', 'NULL')
