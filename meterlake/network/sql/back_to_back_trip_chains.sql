WITH RECURSIVE rides AS (
    SELECT row_number() OVER (ORDER BY pickup, dropoff, origin, destination, vendor_id) AS id, *
    FROM (
        SELECT DISTINCT vendor_id, pickup_datetime AS pickup, dropoff_datetime AS dropoff,
            pulocationid AS origin, dolocationid AS destination
        FROM valid_trips
        WHERE vendorid IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    )
),
links AS (
    SELECT id, lead(id) OVER in_zone AS next_id
    FROM (
        SELECT id, vendor_id, unnest([destination, origin]) AS zone,
            unnest([dropoff, pickup]) AS instant, unnest([false, true]) AS is_pickup
        FROM rides
    )
    WINDOW in_zone AS (PARTITION BY vendor_id, zone ORDER BY instant, is_pickup, id)
    QUALIFY NOT is_pickup AND lead(is_pickup) OVER in_zone
        AND lead(instant) OVER in_zone <= instant + INTERVAL 15 MINUTE
),
walks(head, id) AS (
    SELECT id, id FROM rides WHERE id NOT IN (SELECT next_id FROM links)
    UNION ALL
    SELECT head, next_id FROM walks JOIN links USING (id)
)
SELECT vendor_id, chain_length, count(*) AS chains, avg(span) AS avg_span_minutes
FROM (
    SELECT vendor_id, count(*) AS chain_length,
        (epoch_us(max(dropoff)) - epoch_us(min(pickup))) / 6e7 AS span
    FROM walks JOIN rides USING (id) GROUP BY head, vendor_id
)
GROUP BY ALL
