-- Reference: product history, one version per distinct update time.
with lg as (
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
v as (select * from lg where updated_at is not null qualify row_number() over (partition by product_id, updated_at order by _extracted_at desc) = 1)
select product_id, sku, product_name, category, sub_category, brand, supplier, cost_price, selling_price, is_deleted, effective_from, created_at, updated_at, updated_at as valid_from, lead(updated_at) over (partition by product_id order by updated_at) as valid_to from v
