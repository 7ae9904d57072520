-- Reference: stores whose orders never name an employee.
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
)
select store_id from stg_orders group by 1 having count(employee_id) = 0
