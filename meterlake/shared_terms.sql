-- Terms that the definitions of many queries use.
WITH
-- Every row of every file. delivery_id is null for a month as first published.
file_rows AS NOT MATERIALIZED (
    SELECT *,
        coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false) AS ok_duration,
        coalesce(strftime(tpep_pickup_datetime, '%Y-%m') = year_month, false) AS ok_month,
        coalesce(fare_amount > 0, false) AS ok_fare,
        coalesce(trip_distance > 0 AND trip_distance < 100, false) AS ok_distance,
        ok_duration AND ok_month AND ok_fare AND ok_distance AS is_valid,
        coalesce(round(total_amount * 100), 0)::BIGINT AS total_cents
    FROM (
        SELECT *, NULL::BIGINT AS delivery_id FROM trip_records
        UNION ALL BY NAME
        SELECT r.*, d.year_month FROM trip_redeliveries r JOIN deliveries d USING (delivery_id)
    )
),
bronze AS NOT MATERIALIZED (
    SELECT * FROM file_rows WHERE delivery_id IS NULL
),
-- Bronze with each delivered month replaced by its newest file.
current_bronze AS NOT MATERIALIZED (
    SELECT * FROM bronze WHERE year_month NOT IN (SELECT year_month FROM deliveries)
    UNION ALL
    SELECT * FROM file_rows WHERE delivery_id IN (
        SELECT first(delivery_id ORDER BY delivered_at DESC, delivery_id DESC)
        FROM deliveries GROUP BY year_month
    )
),
valid_trips AS NOT MATERIALIZED (
    SELECT *,
        vendorid AS vendor_id,
        tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime,
        ratecodeid AS ratecode_id,
        pulocationid AS pickup_location_id,
        dolocationid AS dropoff_location_id,
        tpep_pickup_datetime::DATE AS pickup_date,
        hour(tpep_pickup_datetime) AS pickup_hour,
        date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_duration_minutes,
        epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS micros
    FROM bronze WHERE is_valid
),
borough_trips AS NOT MATERIALIZED (
    SELECT t.*, coalesce(z.borough, 'Unknown') AS borough
    FROM valid_trips t LEFT JOIN zone_lookup z ON z.locationid = t.pulocationid
),
trip_calendar AS NOT MATERIALIZED (
    SELECT unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE
        AS trip_date
    FROM valid_trips
),
-- The gate's statistics and verdict for every file that has rows.
gated_files AS NOT MATERIALIZED (
    SELECT year_month, delivery_id,
        count(*) AS row_count,
        avg(fare_amount) AS fare_mean,
        median(fare_amount) AS fare_median,
        median(trip_distance) AS distance_median,
        avg((trip_distance BETWEEN 0 AND 100)::INT) AS distance_share,
        count(fare_amount) / count(*) AS fare_share,
        coalesce(
            fare_mean BETWEEN 15 AND 22 AND fare_median BETWEEN 10 AND 16
            AND distance_median BETWEEN 1 AND 3 AND distance_share >= 0.95 AND fare_share = 1,
            false
        ) AS passed
    FROM file_rows GROUP BY year_month, delivery_id
),
-- Valid trips that find a row in every dimension.
joined_trips AS NOT MATERIALIZED (
    SELECT * FROM valid_trips
    WHERE vendorid IS NOT NULL
        AND payment_type IN (SELECT payment_type FROM payment_lookup)
        AND pulocationid IN (SELECT locationid FROM zone_lookup)
        AND dolocationid IN (SELECT locationid FROM zone_lookup)
)
