-- Events, incidents and complaints within 500 m of each scored listing position (brute force).
WITH p AS (SELECT DISTINCT city, id, latitude, longitude FROM @scored_listings@ s
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
near AS (
    SELECT p.city, p.id, p.latitude, p.longitude, e.type
    FROM p JOIN @all_events@ e ON e.city = p.city
    WHERE e.latitude IS NOT NULL AND e.longitude IS NOT NULL
      AND 2 * 6371008.8e0 * asin(sqrt(least(greatest(pow(sin((radians(e.latitude) - radians(p.latitude)) / 2), 2) + cos(radians(p.latitude)) * cos(radians(e.latitude)) * pow(sin(radians(e.longitude - p.longitude) / 2), 2), 0e0), 1e0))) <= 500
)
SELECT p.city, p.id, p.latitude, p.longitude,
       count(n.type) AS events, count(n.type) FILTER (WHERE n.type = 1) AS incidents,
       count(n.type) FILTER (WHERE n.type <> 1 OR n.type IS NULL) AS complaints
FROM p LEFT JOIN near n ON n.city = p.city AND n.id = p.id AND n.latitude = p.latitude AND n.longitude = p.longitude
GROUP BY p.city, p.id, p.latitude, p.longitude
