-- Reference: customers with empty strings as null.
with stg_customers as (
select
    json_extract_string(raw_data, '$.id') as customer_id,
    json_extract_string(raw_data, '$.firstName') as first_name,
    json_extract_string(raw_data, '$.lastName') as last_name,
    json_extract_string(raw_data, '$.email') as email,
    json_extract_string(raw_data, '$.phone') as phone,
    json_extract_string(raw_data, '$.segment') as segment,
    json_extract_string(raw_data, '$.tier') as tier,
    json_extract_string(raw_data, '$.address') as address,
    json_extract_string(raw_data, '$.city') as city,
    json_extract_string(raw_data, '$.state') as state,
    coalesce((case json_extract_string(raw_data, '$.isDeleted') when 'true' then true when 'false' then false end), false) as is_deleted,
    cast(json_extract_string(raw_data, '$.effectiveFrom') as timestamptz) as effective_from,
    cast(json_extract_string(raw_data, '$.registeredAt') as timestamptz) as registered_at,
    cast(json_extract_string(raw_data, '$.createdAt') as timestamptz) as created_at,
    cast(json_extract_string(raw_data, '$.updatedAt') as timestamptz) as updated_at,
    _extracted_at
from (select * from raw_customers qualify row_number() over (partition by id order by _extracted_at desc) = 1) as raw
)
select nullif(customer_id, '') as customer_id, nullif(first_name, '') as first_name, nullif(last_name, '') as last_name, nullif(email, '') as email, nullif(phone, '') as phone, nullif(segment, '') as segment, nullif(tier, '') as tier, nullif(address, '') as address, nullif(city, '') as city, nullif(state, '') as state, is_deleted, effective_from, registered_at, created_at, updated_at, _extracted_at from stg_customers
