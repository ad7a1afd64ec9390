-- Every (listing position, event) pair of a city within 500 m, events dated in 2018 (brute force).
SELECT * FROM (
    SELECT p.city, p.latitude, p.longitude, e.id AS event_id, e.occur_date, e.description, e.type,
           e.latitude AS event_latitude, e.longitude AS event_longitude,
           2 * 6371008.8e0 * asin(sqrt(least(greatest(pow(sin((radians(e.latitude) - radians(p.latitude)) / 2), 2) + cos(radians(p.latitude)) * cos(radians(e.latitude)) * pow(sin(radians(e.longitude - p.longitude) / 2), 2), 0e0), 1e0))) AS distance_m
    FROM @listing_probes@ p
    JOIN @all_events@ e ON e.city = p.city
    WHERE e.latitude IS NOT NULL AND e.longitude IS NOT NULL
      AND e.occur_date >= DATE '2018-01-01' AND e.occur_date <= DATE '2018-12-31'
) d WHERE distance_m <= 500
