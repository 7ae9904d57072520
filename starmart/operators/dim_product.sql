-- Reference: type-2 product dimension.
with snapp_log as (
select
    json_extract_string(raw_data, '$.id') as product_id,
    json_extract_string(raw_data, '$.sku') as sku,
    json_extract_string(raw_data, '$.name') as product_name,
    json_extract_string(raw_data, '$.category') as category,
    json_extract_string(raw_data, '$.subCategory') as sub_category,
    json_extract_string(raw_data, '$.brand') as brand,
    json_extract_string(raw_data, '$.supplier') as supplier,
    cast(json_extract_string(raw_data, '$.costPrice') as decimal(12,2)) as cost_price,
    cast(json_extract_string(raw_data, '$.sellingPrice') as decimal(12,2)) as selling_price,
    coalesce((case json_extract_string(raw_data, '$.isDeleted') when 'true' then true when 'false' then false end), false) as is_deleted,
    cast(json_extract_string(raw_data, '$.effectiveFrom') as timestamptz) as effective_from,
    cast(json_extract_string(raw_data, '$.createdAt') as timestamptz) as created_at,
    cast(json_extract_string(raw_data, '$.updatedAt') as timestamptz) as updated_at,
    _extracted_at
from raw_products as raw
),
snapp_seen as (
    select *, max(updated_at) over (partition by product_id order by _extracted_at, updated_at
        rows between unbounded preceding and 1 preceding) as _seen_max
    from snapp_log where updated_at is not null
),
snapp as (
    select product_id, sku, product_name, category, sub_category, brand, supplier, cost_price, selling_price, is_deleted, effective_from, created_at, updated_at, updated_at as valid_from,
        lead(updated_at) over (partition by product_id order by updated_at) as valid_to
    from snapp_seen where _seen_max is null or updated_at > _seen_max
),
dimp as (
    select md5(concat_ws('-', coalesce(product_id, '_surrogate_key_null_'), coalesce(strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f'), '_surrogate_key_null_'))) as product_sk,
        product_id, sku, product_name, category, sub_category, brand, supplier, cost_price, selling_price,
        cast(selling_price - cost_price as decimal(13,2)) as gross_margin,
        case when cost_price > 0 then cast(cast(sign((cast(selling_price * 100 as bigint) - cast(cost_price * 100 as bigint)) * 10000)
            * ((abs((cast(selling_price * 100 as bigint) - cast(cost_price * 100 as bigint)) * 10000) * 2 + cast(cost_price * 100 as bigint))
               // (2 * cast(cost_price * 100 as bigint))) as decimal(18,0)) * 0.01 as decimal(12,2)) end as margin_pct,
        is_deleted, valid_from, valid_to, valid_to is null as is_current
    from snapp
)
select * from dimp
