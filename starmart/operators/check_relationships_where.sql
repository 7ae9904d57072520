-- Reference: lines with a total whose order is not active.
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
stg_order_items as (
select
    json_extract_string(raw_data, '$.id') as order_item_id,
    json_extract_string(raw_data, '$.orderId') as order_id,
    json_extract_string(raw_data, '$.productId') as product_id,
    cast(cast(json_extract_string(raw_data, '$.quantity') as decimal(38,9)) as integer) as quantity,
    cast(json_extract_string(raw_data, '$.unitPrice') as decimal(12,2)) as unit_price,
    coalesce(cast(json_extract_string(raw_data, '$.discountPct') as decimal(10,4)), 0) as discount_pct,
    cast(json_extract_string(raw_data, '$.lineTotal') as decimal(12,2)) as line_total,
    cast(json_extract_string(raw_data, '$.createdAt') as timestamptz) as created_at,
    cast(json_extract_string(raw_data, '$.updatedAt') as timestamptz) as updated_at,
    _extracted_at
from (select * from raw_order_items qualify row_number() over (partition by order_item_id order by _extracted_at desc) = 1) as raw
)
select i.order_item_id, i.order_id from stg_order_items i where i.line_total is not null and i.order_id is not null and not exists (select 1 from stg_orders o where not o.is_deleted and o.order_id = i.order_id)
