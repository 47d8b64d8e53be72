WITH numbered AS (
    SELECT *, round(fare_amount * 100)::BIGINT AS cents,
        (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid) AS ride,
        row_number() OVER (PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
            pulocationid, dolocationid, fare_amount) AS turn
    FROM bronze WHERE is_valid OR fare_amount < 0
)
SELECT t.year_month, count(*) AS trips, count(r.turn) AS refunded_trips,
    sum(t.cents)::BIGINT AS gross_fare_cents,
    coalesce(-sum(r.cents), 0)::BIGINT AS refunded_fare_cents,
    gross_fare_cents - refunded_fare_cents AS net_fare_cents
FROM numbered t
LEFT JOIN numbered r
    ON r.ride IS NOT DISTINCT FROM t.ride AND r.fare_amount = -t.fare_amount AND r.turn = t.turn
WHERE t.is_valid GROUP BY t.year_month
