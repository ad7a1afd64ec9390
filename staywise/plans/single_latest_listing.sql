-- One latest row per (city, id): the first in a fixed column order, NULLs last.
SELECT city, id, name, host_name, neighbourhood, latitude, longitude, room_type, price, minimum_nights,
       number_of_reviews
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY city, id
        ORDER BY name ASC NULLS LAST, host_name ASC NULLS LAST, neighbourhood ASC NULLS LAST,
                 latitude ASC NULLS LAST, longitude ASC NULLS LAST, room_type ASC NULLS LAST,
                 price ASC NULLS LAST, minimum_nights ASC NULLS LAST) AS rn
    FROM @latest_listings@ x
) t
WHERE rn = 1
