-- Reference: entities whose latest pull is older than 24 hours before the as-of time.
select entity, latest from (
select 'customers' as entity, max(_extracted_at) as latest from raw_customers
union all select 'products' as entity, max(_extracted_at) as latest from raw_products
union all select 'stores' as entity, max(_extracted_at) as latest from raw_stores
union all select 'employees' as entity, max(_extracted_at) as latest from raw_employees
union all select 'orders' as entity, max(_extracted_at) as latest from raw_orders
union all select 'order_items' as entity, max(_extracted_at) as latest from raw_order_items
union all select 'payments' as entity, max(_extracted_at) as latest from raw_payments
union all select 'inventory_movements' as entity, max(_extracted_at) as latest from raw_inventory_movements
union all select 'payment_methods' as entity, max(_extracted_at) as latest from raw_payment_methods
) where latest < timestamptz '2025-12-25 12:00:00+00'
