WITH fares AS (SELECT *, round(fare_amount * 100)::BIGINT AS fare_cents FROM valid_trips),
quartiles AS (
    SELECT pulocationid, dolocationid,
        list(fare_cents ORDER BY fare_cents)[ceil(count(*) / 4)::BIGINT] AS q1_cents,
        list(fare_cents ORDER BY fare_cents)[ceil(3 * count(*) / 4)::BIGINT] AS q3_cents
    FROM fares GROUP BY ALL HAVING count(*) >= 20
)
SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    fare_cents, q1_cents, q3_cents, if(fare_cents < q1_cents, 'low', 'high') AS side
FROM fares JOIN quartiles USING (pulocationid, dolocationid)
WHERE greatest(q1_cents - fare_cents, fare_cents - q3_cents) > 3 * (q3_cents - q1_cents)
