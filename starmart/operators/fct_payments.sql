-- Reference: payment fact.
with stg_payments as (
select *, case when amount_paid = 0 then 'zero_amount' when amount_paid < 0 and payment_status is not null and payment_status <> 'refund' then 'unexplained_negative' else 'valid' end as payment_flag
from (
select
    json_extract_string(raw_data, '$.id') as payment_id,
    json_extract_string(raw_data, '$.orderId') as order_id,
    json_extract_string(raw_data, '$.customerId') as customer_id,
    json_extract_string(raw_data, '$.paymentMethodId') as payment_method_id,
    cast(json_extract_string(raw_data, '$.amountPaid') as decimal(12,2)) as amount_paid,
    json_extract_string(raw_data, '$.currency') as currency,
    json_extract_string(raw_data, '$.status') as payment_status,
    json_extract_string(raw_data, '$.paymentType') as payment_type,
    json_extract_string(raw_data, '$.reference') as reference,
    cast(json_extract_string(raw_data, '$.paidAt') as timestamptz) as paid_at,
    cast(json_extract_string(raw_data, '$.createdAt') as timestamptz) as created_at,
    cast(json_extract_string(raw_data, '$.updatedAt') as timestamptz) as updated_at,
    _extracted_at
from (select * from raw_payments qualify row_number() over (partition by payment_id order by _extracted_at desc) = 1) as raw
) as p
),
stg_payment_methods as (
select
    json_extract_string(raw_data, '$.id') as payment_method_id,
    json_extract_string(raw_data, '$.name') as method_name,
    json_extract_string(raw_data, '$.provider') as provider,
    coalesce((case json_extract_string(raw_data, '$.isDigital') when 'true' then true when 'false' then false end), false) as is_digital,
    cast(json_extract_string(raw_data, '$.createdAt') as timestamptz) as created_at,
    cast(json_extract_string(raw_data, '$.updatedAt') as timestamptz) as updated_at,
    _extracted_at
from (select * from raw_payment_methods qualify row_number() over (partition by payment_method_id order by _extracted_at desc) = 1) as raw
),
stg_orders as (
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
dimpm as (select md5(concat_ws('-', coalesce(payment_method_id, '_surrogate_key_null_'))) as payment_method_sk, payment_method_id, method_name, provider, is_digital from stg_payment_methods),
dims as (select md5(concat_ws('-', coalesce(store_id, '_surrogate_key_null_'))) as store_sk, store_id, store_name, city, state, address, phone, manager_name, opened_date from stg_stores)

select md5(concat_ws('-', coalesce(p.payment_id, '_surrogate_key_null_'))) as payment_sk, m.payment_method_sk, (case when cast(p.paid_at as date) between date '2023-01-01' and date '2025-12-31' then cast(strftime(cast(p.paid_at as date), '%Y%m%d') as integer) end) as payment_date_key, s.store_sk,
    p.payment_id, p.order_id, p.customer_id, p.amount_paid, p.currency, p.payment_status, p.payment_type,
    coalesce(p.amount_paid < 0, false) as is_refund, p.paid_at
from stg_payments p
left join dimpm m on m.payment_method_id = p.payment_method_id
left join stg_orders o on o.order_id = p.order_id
left join dims s on s.store_id = o.store_id
where p.payment_flag = 'valid'
