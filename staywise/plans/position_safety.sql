-- Ten times the share of a city's other positions with as many nearby events or more.
WITH c AS (SELECT * FROM @nearby_counts@ n),
s AS (SELECT city, id, latitude, longitude, max(final_score) AS final_score FROM @scored_listings@ x GROUP BY ALL)
SELECT c.city, c.id, c.latitude, c.longitude, c.incidents, c.complaints,
       (SELECT CASE WHEN count(*) > 1 AND max(o.events) > 0
                    THEN 10e0 * (count(*) FILTER (WHERE o.events >= c.events) - 1) / (count(*) - 1) END
        FROM c o WHERE o.city = c.city) AS safety_score,
       s.final_score
FROM c JOIN s ON s.city = c.city AND s.id = c.id AND s.latitude = c.latitude AND s.longitude = c.longitude
