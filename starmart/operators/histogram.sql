-- Reference: unit prices in 20 bins of 5000.
with stg_order_items as (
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
,
b as (select case when unit_price < 0 then 0 when unit_price >= 100000 then 21 else cast(floor(unit_price / 5000) as integer) + 1 end as bin
        from stg_order_items where unit_price is not null)
select bin, case when bin > 0 then cast((bin - 1) * 5000 as decimal(12,2)) end as bin_lo,
    case when bin <= 20 then cast(bin * 5000 as decimal(12,2)) end as bin_hi, count(*) as n
from b group by 1
