SELECT t.vendor_id, t.pickup_datetime, t.dropoff_datetime, t.pickup_location_id,
    t.dropoff_location_id, t.fare_amount,
    r.year_month AS refund_month, r.payment_type AS refund_payment_type
FROM valid_trips t
JOIN trip_records r ON r.fare_amount = -t.fare_amount
    AND r.tpep_pickup_datetime = t.pickup_datetime AND r.tpep_dropoff_datetime = t.dropoff_datetime
    AND r.vendorid IS NOT DISTINCT FROM t.vendorid
    AND r.pulocationid IS NOT DISTINCT FROM t.pulocationid
    AND r.dolocationid IS NOT DISTINCT FROM t.dolocationid
WHERE r.year_month IN (t.year_month, strftime(t.pickup_date + INTERVAL 1 MONTH, '%Y-%m'))
