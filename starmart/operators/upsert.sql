-- Reference: order lake state (equal to the last pull of every order).
select order_id, raw_data, updated_at, _extracted_at from raw_orders qualify row_number() over (partition by order_id order by (_extracted_at >= timestamptz '2025-07-01 00:00:00+00') desc, _extracted_at desc) = 1
