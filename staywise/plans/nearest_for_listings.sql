-- The 60 nearest events of the same city for every scored listing position (brute force).
SELECT city, latitude, longitude, rank, event_id, occur_date, description, type, event_latitude, event_longitude,
       distance FROM (
    SELECT p.city, p.latitude, p.longitude, e.id AS event_id, e.occur_date, e.description, e.type,
           e.latitude AS event_latitude, e.longitude AS event_longitude,
           sqrt((e.latitude - p.latitude) ** 2 + (e.longitude - p.longitude) ** 2) AS distance,
           CAST(row_number() OVER (PARTITION BY p.city, p.latitude, p.longitude ORDER BY
               sqrt((e.latitude - p.latitude) ** 2 + (e.longitude - p.longitude) ** 2), e.type NULLS LAST,
               e.id NULLS LAST, e.occur_date NULLS LAST, e.description NULLS LAST, e.latitude NULLS LAST,
               e.longitude NULLS LAST) AS INTEGER) AS rank
    FROM @listing_probes@ p
    JOIN @all_events@ e ON e.city = p.city AND e.latitude IS NOT NULL AND e.longitude IS NOT NULL
) t WHERE rank <= 60
