-- Reference: orders changed after the orders cursor.
select r.order_id, r.raw_data, r.updated_at, r._extracted_at from raw_orders r where r.updated_at is null or r.updated_at > (select last_updated from extract_cursors where entity_name = 'orders')
