-- Reference: daily stock per product-store pair.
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
snapp_log as (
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
),
dims as (select md5(concat_ws('-', coalesce(store_id, '_surrogate_key_null_'))) as store_sk, store_id, store_name, city, state, address, phone, manager_name, opened_date from stg_stores),
dimd as (
    select cast(strftime(d, '%Y%m%d') as integer) as date_key, d as calendar_date, year(d) as year, quarter(d) as quarter,
        month(d) as month_number, rpad(strftime(d, '%B'), 9, ' ') as month_name, strftime(d, '%b') as month_abbr,
        weekofyear(d) as week_of_year, day(d) as day_of_month, dayofweek(d) as day_of_week,
        rpad(strftime(d, '%A'), 9, ' ') as day_name, dayofweek(d) in (0, 6) as is_weekend,
        d in (select holiday_date from public_holidays) as is_public_holiday, strftime(d, '%Y-%m') as year_month
    from (select cast(range as date) as d from range(date '2023-01-01', date '2026-01-01', interval 1 day))
)
,
pairs as (select distinct product_id, store_id from stg_inventory_movements),
daily as (
    select product_id, store_id, cast(moved_at as date) as d,
        sum(case when movement_type = 'OUT' then -quantity else quantity end) as u
    from stg_inventory_movements group by all
),
grid as (
    select p.product_id, p.store_id, c.calendar_date, c.date_key, cast(coalesce(dl.u, 0) as bigint) as units_moved
    from pairs p cross join dimd c
    left join daily dl on dl.product_id is not distinct from p.product_id and dl.store_id is not distinct from p.store_id and dl.d = c.calendar_date
)
select substr(md5(concat_ws('-', coalesce(g.product_id, '_surrogate_key_null_'), coalesce(g.store_id, '_surrogate_key_null_'))), 1, 24)
        || printf('%08x', g.date_key) as inventory_daily_sk,
    dp.product_sk, ds.store_sk, g.date_key as snapshot_date_key, g.product_id, g.store_id, g.calendar_date as snapshot_date, g.units_moved,
    cast(sum(g.units_moved) over (partition by g.product_id, g.store_id order by g.calendar_date rows between unbounded preceding and current row) as bigint) as end_of_day_stock
from grid g
left join dimp dp on dp.product_id = g.product_id and dp.valid_to is null
left join dims ds on ds.store_id = g.store_id
