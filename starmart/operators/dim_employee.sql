-- Reference: employee dimension.
with stg_employees as (
select
    json_extract_string(raw_data, '$.id') as employee_id,
    json_extract_string(raw_data, '$.storeId') as store_id,
    json_extract_string(raw_data, '$.firstName') as first_name,
    json_extract_string(raw_data, '$.lastName') as last_name,
    json_extract_string(raw_data, '$.email') as email,
    json_extract_string(raw_data, '$.role') as role,
    cast(json_extract_string(raw_data, '$.hiredDate') as date) as hired_date,
    coalesce((case json_extract_string(raw_data, '$.isDeleted') when 'true' then true when 'false' then false end), false) as is_deleted,
    cast(json_extract_string(raw_data, '$.createdAt') as timestamptz) as created_at,
    cast(json_extract_string(raw_data, '$.updatedAt') as timestamptz) as updated_at,
    _extracted_at
from (select * from raw_employees qualify row_number() over (partition by employee_id order by _extracted_at desc) = 1) as raw
),
dime as (select md5(concat_ws('-', coalesce(employee_id, '_surrogate_key_null_'))) as employee_sk, employee_id, store_id, first_name, last_name, first_name || ' ' || last_name as full_name, email, role, hired_date, is_deleted from stg_employees)
select * from dime
