-- Reference: store dimension.
with stg_stores as (
select
    json_extract_string(raw_data, '$.id') as store_id,
    json_extract_string(raw_data, '$.name') as store_name,
    json_extract_string(raw_data, '$.city') as city,
    json_extract_string(raw_data, '$.state') as state,
    json_extract_string(raw_data, '$.address') as address,
    json_extract_string(raw_data, '$.phone') as phone,
    json_extract_string(raw_data, '$.managerName') as manager_name,
    cast(json_extract_string(raw_data, '$.openedDate') as date) as opened_date,
    cast(json_extract_string(raw_data, '$.createdAt') as timestamptz) as created_at,
    cast(json_extract_string(raw_data, '$.updatedAt') as timestamptz) as updated_at,
    _extracted_at
from (select * from raw_stores qualify row_number() over (partition by store_id order by _extracted_at desc) = 1) as raw
),
dims as (select md5(concat_ws('-', coalesce(store_id, '_surrogate_key_null_'))) as store_sk, store_id, store_name, city, state, address, phone, manager_name, opened_date from stg_stores)
select * from dims
