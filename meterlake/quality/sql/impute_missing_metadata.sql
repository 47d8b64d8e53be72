WITH known AS (
    UNPIVOT (SELECT pulocationid, dolocationid, passenger_count, ratecode_id FROM valid_trips)
    ON passenger_count, ratecode_id INTO NAME field VALUE x
),
on_route AS (
    SELECT pulocationid, dolocationid,
        first(x ORDER BY n DESC, x) FILTER (field = 'passenger_count') AS route_passengers,
        first(x ORDER BY n DESC, x) FILTER (field = 'ratecode_id') AS route_ratecode
    FROM (SELECT *, count(*) AS n FROM known GROUP BY ALL) GROUP BY ALL
),
overall AS (
    SELECT field, first(x ORDER BY n DESC, x) AS x
    FROM (SELECT field, x, count(*) AS n FROM known GROUP BY ALL) GROUP BY field
),
filled AS (
    SELECT *,
        coalesce(passenger_count, route_passengers,
            (SELECT x FROM overall WHERE field = 'passenger_count')) AS passengers,
        coalesce(ratecode_id, route_ratecode,
            (SELECT x FROM overall WHERE field = 'ratecode_id')) AS ratecode
    FROM valid_trips LEFT JOIN on_route USING (pulocationid, dolocationid)
    WHERE payment_type = 0
)
SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    passengers AS passenger_count, ratecode AS ratecode_id,
    passengers IS DISTINCT FROM filled.passenger_count AS passengers_imputed,
    ratecode IS DISTINCT FROM filled.ratecode_id AS ratecode_imputed
FROM filled
