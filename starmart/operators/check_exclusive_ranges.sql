-- Reference: customer versions that overlap or leave gaps.
with snapc_log as (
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
from raw_customers as raw
),
snapc_seen as (
    select *, max(updated_at) over (partition by customer_id order by _extracted_at, updated_at
        rows between unbounded preceding and 1 preceding) as _seen_max
    from snapc_log where updated_at is not null
),
snapc as (
    select customer_id, first_name, last_name, email, phone, segment, tier, address, city, state, is_deleted, effective_from, registered_at, created_at, updated_at, updated_at as valid_from,
        lead(updated_at) over (partition by customer_id order by updated_at) as valid_to
    from snapc_seen where _seen_max is null or updated_at > _seen_max
),
dimc as (
    select md5(concat_ws('-', coalesce(customer_id, '_surrogate_key_null_'), coalesce(strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f'), '_surrogate_key_null_'))) as customer_sk,
        customer_id, first_name, last_name, first_name || ' ' || last_name as full_name, email, phone, segment, tier,
        address, city, state, is_deleted, valid_from, valid_to, valid_to is null as is_current
    from snapc
)
,
r as (select customer_id, valid_from, valid_to, coalesce(valid_to, timestamptz '9999-12-31 00:00:00+00') as hi,
        lead(valid_from) over (partition by customer_id order by valid_from) as nxt from dimc)
select customer_id, valid_from, valid_to from r
where valid_from is null or hi is null or valid_from >= hi or (nxt is not null and hi <> nxt)
