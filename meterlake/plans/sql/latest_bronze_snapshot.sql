SELECT * EXCLUDE (delivery_id, ok_duration, ok_month, ok_fare, ok_distance, is_valid, total_cents)
FROM current_bronze
