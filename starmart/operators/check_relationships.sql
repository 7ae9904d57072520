-- Reference: orders whose customer is unknown.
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
stg_customers as (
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
select o.order_id, o.customer_id from stg_orders o where o.customer_id is not null and not exists (select 1 from stg_customers c where c.customer_id = o.customer_id)
