-- Reference: payment method dimension.
with stg_payment_methods as (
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
dimpm as (select md5(concat_ws('-', coalesce(payment_method_id, '_surrogate_key_null_'))) as payment_method_sk, payment_method_id, method_name, provider, is_digital from stg_payment_methods)
select * from dimpm
