-- Reference: revenue, orders, units, profit and profit share per category.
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
stg_employees as (
select
    json_extract_string(raw_data, '$.id') as employee_id,
    json_extract_string(raw_data, '$.storeId') as store_id,
    json_extract_string(raw_data, '$.firstName') as first_name,
    json_extract_string(raw_data, '$.lastName') as last_name,
    json_extract_string(raw_data, '$.email') as email,
    json_extract_string(raw_data, '$.role') as role,
    cast(json_extract_string(raw_data, '$.hiredDate') as date) as hired_date,
    coalesce((case json_extract_string(raw_data, '$.isDeleted') when 'true' then true when 'false' then false end), false) as is_deleted,
    cast(json_extract_string(raw_data, '$.createdAt') as timestamptz) as created_at,
    cast(json_extract_string(raw_data, '$.updatedAt') as timestamptz) as updated_at,
    _extracted_at
from (select * from raw_employees qualify row_number() over (partition by employee_id order by _extracted_at desc) = 1) as raw
),
snapc_log as (
select
    json_extract_string(raw_data, '$.id') as customer_id,
    json_extract_string(raw_data, '$.firstName') as first_name,
    json_extract_string(raw_data, '$.lastName') as last_name,
    json_extract_string(raw_data, '$.email') as email,
    json_extract_string(raw_data, '$.phone') as phone,
    json_extract_string(raw_data, '$.segment') as segment,
    json_extract_string(raw_data, '$.tier') as tier,
    json_extract_string(raw_data, '$.address') as address,
    json_extract_string(raw_data, '$.city') as city,
    json_extract_string(raw_data, '$.state') as state,
    coalesce((case json_extract_string(raw_data, '$.isDeleted') when 'true' then true when 'false' then false end), false) as is_deleted,
    cast(json_extract_string(raw_data, '$.effectiveFrom') as timestamptz) as effective_from,
    cast(json_extract_string(raw_data, '$.registeredAt') as timestamptz) as registered_at,
    cast(json_extract_string(raw_data, '$.createdAt') as timestamptz) as created_at,
    cast(json_extract_string(raw_data, '$.updatedAt') as timestamptz) as updated_at,
    _extracted_at
from raw_customers as raw
),
snapc_seen as (
    select *, max(updated_at) over (partition by customer_id order by _extracted_at, updated_at
        rows between unbounded preceding and 1 preceding) as _seen_max
    from snapc_log where updated_at is not null
),
snapc as (
    select customer_id, first_name, last_name, email, phone, segment, tier, address, city, state, is_deleted, effective_from, registered_at, created_at, updated_at, updated_at as valid_from,
        lead(updated_at) over (partition by customer_id order by updated_at) as valid_to
    from snapc_seen where _seen_max is null or updated_at > _seen_max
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
dimc as (
    select md5(concat_ws('-', coalesce(customer_id, '_surrogate_key_null_'), coalesce(strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f'), '_surrogate_key_null_'))) as customer_sk,
        customer_id, first_name, last_name, first_name || ' ' || last_name as full_name, email, phone, segment, tier,
        address, city, state, is_deleted, valid_from, valid_to, valid_to is null as is_current
    from snapc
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
dime as (select md5(concat_ws('-', coalesce(employee_id, '_surrogate_key_null_'))) as employee_sk, employee_id, store_id, first_name, last_name, first_name || ' ' || last_name as full_name, email, role, hired_date, is_deleted from stg_employees),
sales as (
    select md5(concat_ws('-', coalesce(i.order_item_id, '_surrogate_key_null_'))) as sales_sk,
        c.customer_sk, p.product_sk, s.store_sk, e.employee_sk, (case when cast(o.ordered_at as date) between date '2023-01-01' and date '2025-12-31' then cast(strftime(cast(o.ordered_at as date), '%Y%m%d') as integer) end) as order_date_key,
        i.order_id, i.order_item_id, i.quantity, i.unit_price, i.discount_pct,
        cast(round(i.unit_price * i.discount_pct * 0.01, 2) as decimal(12,2)) as discount_amount,
        i.line_total as revenue,
        cast(i.line_total - p.cost_price * i.quantity as decimal(18,2)) as gross_profit,
        o.status as order_status
    from stg_order_items i
    join stg_orders o on o.order_id = i.order_id and not o.is_deleted
    left join dimc c on c.customer_id = o.customer_id and c.valid_from <= o.ordered_at and (c.valid_to is null or o.ordered_at < c.valid_to)
    left join dimp p on p.product_id = i.product_id and p.valid_from <= o.ordered_at and (p.valid_to is null or o.ordered_at < p.valid_to)
    left join dims s on s.store_id = o.store_id
    left join dime e on e.employee_id = o.employee_id
)
,
agg as (
    select p.category, sum(f.revenue) as revenue, count(distinct f.order_id) as orders, sum(f.quantity) as units,
        sum(f.gross_profit) as gross_profit, sum(cast(round(f.gross_profit * 100) as hugeint)) as gc, sum(cast(round(f.revenue * 100) as hugeint)) as rc
    from sales f join dimp p on p.product_sk = f.product_sk
    group by 1
)
select category, cast(revenue as decimal(22,2)) as revenue, orders, cast(units as bigint) as units,
    cast(gross_profit as decimal(28,2)) as gross_profit,
    case when rc <> 0 then cast(cast((sign(gc * 10000) * sign(rc) * ((abs(gc * 10000) * 2 + abs(rc)) // (2 * abs(rc)))) as decimal(18,0)) * 0.01 as decimal(12,2)) end as margin_pct
from agg
