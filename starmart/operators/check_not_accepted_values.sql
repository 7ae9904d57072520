-- Reference: movement types outside the model.
with stg_inventory_movements as (
select
    json_extract_string(raw_data, '$.id') as movement_id,
    json_extract_string(raw_data, '$.productId') as product_id,
    json_extract_string(raw_data, '$.storeId') as store_id,
    json_extract_string(raw_data, '$.movementType') as movement_type,
    cast(cast(json_extract_string(raw_data, '$.quantity') as decimal(38,9)) as integer) as quantity,
    json_extract_string(raw_data, '$.referenceId') as reference_id,
    json_extract_string(raw_data, '$.referenceType') as reference_type,
    json_extract_string(raw_data, '$.notes') as notes,
    cast(json_extract_string(raw_data, '$.movedAt') as timestamptz) as moved_at,
    cast(json_extract_string(raw_data, '$.createdAt') as timestamptz) as created_at,
    cast(json_extract_string(raw_data, '$.updatedAt') as timestamptz) as updated_at,
    _extracted_at
from (select * from raw_inventory_movements qualify row_number() over (partition by movement_id order by _extracted_at desc) = 1) as raw
)
select movement_type, count(*) as n from stg_inventory_movements where movement_type in ('RETURN', 'TRANSFER') group by 1
