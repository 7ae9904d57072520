-- Reference: last pull per movement.
select movement_id, raw_data, updated_at, _extracted_at from raw_inventory_movements qualify row_number() over (partition by movement_id order by _extracted_at desc) = 1
