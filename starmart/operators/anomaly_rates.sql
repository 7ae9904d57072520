-- Reference: daily share of flagged payments.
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
)

select cast(paid_at as date) as paid_date, count(*) as payments, count(*) filter (where payment_flag <> 'valid') as flagged,
    cast(count(*) filter (where payment_flag <> 'valid') as double) / count(*) as flagged_share,
    cast(count(*) filter (where payment_flag <> 'valid') as double) / count(*) > 0.02 as above_threshold
from stg_payments where paid_at is not null group by 1
