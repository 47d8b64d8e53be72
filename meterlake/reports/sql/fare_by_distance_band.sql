SELECT band_miles, count(*) AS trips,
    sum(count(*)) OVER (ORDER BY band_miles) / sum(count(*)) OVER () AS cumulative_share,
    median(fare_amount) AS median_fare, sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM (SELECT *, floor(trip_distance)::BIGINT AS band_miles FROM valid_trips) GROUP BY band_miles
