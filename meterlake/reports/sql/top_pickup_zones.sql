SELECT row_number() OVER (ORDER BY count(*) DESC, borough NULLS LAST, zone NULLS LAST) AS place,
    borough, zone, count(*) AS trips
FROM valid_trips JOIN zone_lookup ON locationid = pulocationid
GROUP BY borough, zone ORDER BY place LIMIT 3
