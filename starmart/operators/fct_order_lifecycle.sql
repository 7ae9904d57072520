-- Reference: order lifecycle fact.
with stg_orders as (
select
    json_extract_string(raw_data, '$.id') as order_id,
    json_extract_string(raw_data, '$.customerId') as customer_id,
    json_extract_string(raw_data, '$.storeId') as store_id,
    json_extract_string(raw_data, '$.employeeId') as employee_id,
    json_extract_string(raw_data, '$.status') as status,
    json_extract_string(raw_data, '$.discountCode') as discount_code,
    cast(json_extract_string(raw_data, '$.discountAmount') as decimal(12,2)) as discount_amount,
    cast(json_extract_string(raw_data, '$.totalAmount') as decimal(12,2)) as total_amount,
    cast(json_extract_string(raw_data, '$.orderedAt') as timestamptz) as ordered_at,
    cast(json_extract_string(raw_data, '$.paidAt') as timestamptz) as paid_at,
    cast(json_extract_string(raw_data, '$.shippedAt') as timestamptz) as shipped_at,
    cast(json_extract_string(raw_data, '$.deliveredAt') as timestamptz) as delivered_at,
    cast(json_extract_string(raw_data, '$.cancelledAt') as timestamptz) as cancelled_at,
    cast(json_extract_string(raw_data, '$.createdAt') as timestamptz) as created_at,
    cast(json_extract_string(raw_data, '$.updatedAt') as timestamptz) as updated_at,
    json_extract_string(raw_data, '$.cancelledAt') is not null as is_deleted,
    _extracted_at
from (select * from raw_orders qualify row_number() over (partition by order_id order by _extracted_at desc) = 1) as raw
),
stg_stores as (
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
snapc_log as (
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
),
dims as (select md5(concat_ws('-', coalesce(store_id, '_surrogate_key_null_'))) as store_sk, store_id, store_name, city, state, address, phone, manager_name, opened_date from stg_stores)

select md5(concat_ws('-', coalesce(o.order_id, '_surrogate_key_null_'))) as lifecycle_sk, c.customer_sk, s.store_sk,
    (case when cast(o.ordered_at as date) between date '2023-01-01' and date '2025-12-31' then cast(strftime(cast(o.ordered_at as date), '%Y%m%d') as integer) end) as order_date_key, (case when cast(o.paid_at as date) between date '2023-01-01' and date '2025-12-31' then cast(strftime(cast(o.paid_at as date), '%Y%m%d') as integer) end) as paid_date_key,
    (case when cast(o.shipped_at as date) between date '2023-01-01' and date '2025-12-31' then cast(strftime(cast(o.shipped_at as date), '%Y%m%d') as integer) end) as shipped_date_key, (case when cast(o.delivered_at as date) between date '2023-01-01' and date '2025-12-31' then cast(strftime(cast(o.delivered_at as date), '%Y%m%d') as integer) end) as delivered_date_key,
    o.order_id, o.ordered_at, o.paid_at, o.shipped_at, o.delivered_at, o.cancelled_at, o.status, o.is_deleted as is_cancelled,
    cast(cast(sign((epoch_us(o.paid_at) - epoch_us(o.ordered_at))) * ((abs((epoch_us(o.paid_at) - epoch_us(o.ordered_at))) + 180000000) // 360000000) as decimal(18,0)) * 0.1 as decimal(12,1)) as hours_to_payment, cast(cast(sign((epoch_us(o.shipped_at) - epoch_us(o.paid_at))) * ((abs((epoch_us(o.shipped_at) - epoch_us(o.paid_at))) + 180000000) // 360000000) as decimal(18,0)) * 0.1 as decimal(12,1)) as hours_to_shipment,
    cast(cast(sign((epoch_us(o.delivered_at) - epoch_us(o.shipped_at))) * ((abs((epoch_us(o.delivered_at) - epoch_us(o.shipped_at))) + 180000000) // 360000000) as decimal(18,0)) * 0.1 as decimal(12,1)) as hours_to_delivery, cast(cast(sign((epoch_us(o.delivered_at) - epoch_us(o.ordered_at))) * ((abs((epoch_us(o.delivered_at) - epoch_us(o.ordered_at))) + 180000000) // 360000000) as decimal(18,0)) * 0.1 as decimal(12,1)) as total_hours,
    o.total_amount, o.discount_amount
from stg_orders o
left join dimc c on c.customer_id = o.customer_id and c.valid_to is null
left join dims s on s.store_id = o.store_id
