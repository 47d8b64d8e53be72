SELECT pickup_date AS trip_date, vendor_id, payment_type, count(*) AS trips,
    sum(total_cents)::BIGINT AS revenue_cents,
    sum(coalesce(round(tip_amount * 100), 0)::BIGINT)::BIGINT AS tip_cents
FROM valid_trips GROUP BY ALL
