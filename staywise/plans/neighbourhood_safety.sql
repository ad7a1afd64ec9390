-- Mean nearby events, incidents and complaints per city and neighbourhood (brute force).
WITH p AS (SELECT DISTINCT city, neighbourhood, id, latitude, longitude FROM @scored_listings@ s
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
c AS (
    SELECT p.city, p.neighbourhood, p.id, p.latitude, p.longitude,
           count(e.type) AS events, count(e.type) FILTER (WHERE e.type = 1) AS incidents
    FROM p LEFT JOIN @all_events@ e ON e.city = p.city AND e.latitude IS NOT NULL AND e.longitude IS NOT NULL
         AND 2 * 6371008.8e0 * asin(sqrt(least(greatest(pow(sin((radians(e.latitude) - radians(p.latitude)) / 2), 2) + cos(radians(p.latitude)) * cos(radians(e.latitude)) * pow(sin(radians(e.longitude - p.longitude) / 2), 2), 0e0), 1e0))) <= 500
    GROUP BY p.city, p.neighbourhood, p.id, p.latitude, p.longitude
)
SELECT city, neighbourhood, count(*) AS probes, avg(events) AS avg_events, avg(incidents) AS avg_incidents,
       avg(events - incidents) AS avg_complaints
FROM c GROUP BY city, neighbourhood
