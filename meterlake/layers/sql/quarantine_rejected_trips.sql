SELECT * EXCLUDE (delivery_id, ok_duration, ok_month, ok_fare, ok_distance, is_valid, total_cents),
    concat_ws(
        ',',
        CASE WHEN NOT ok_duration THEN 'duration' END,
        CASE WHEN NOT ok_month THEN 'month' END,
        CASE WHEN NOT ok_fare THEN 'fare' END,
        CASE WHEN NOT ok_distance THEN 'distance' END
    ) AS reasons
FROM bronze WHERE NOT is_valid
