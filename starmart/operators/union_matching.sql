-- Reference: every raw log but payment methods stacked by name.
select id, product_id, store_id, employee_id, order_id, order_item_id, payment_id, movement_id, raw_data, updated_at, _extracted_at, source_table from (
select *, 'raw_customers' as source_table from raw_customers
union all by name select *, 'raw_products' as source_table from raw_products
union all by name select *, 'raw_stores' as source_table from raw_stores
union all by name select *, 'raw_employees' as source_table from raw_employees
union all by name select *, 'raw_orders' as source_table from raw_orders
union all by name select *, 'raw_order_items' as source_table from raw_order_items
union all by name select *, 'raw_payments' as source_table from raw_payments
union all by name select *, 'raw_inventory_movements' as source_table from raw_inventory_movements
)
