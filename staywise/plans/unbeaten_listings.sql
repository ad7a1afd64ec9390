-- Every candidate compared with every other of its city and room type.
WITH c AS (
    SELECT s.city, s.room_type, s.id, s.name, s.neighbourhood, s.latitude, s.longitude, s.price,
           round(s.final_score, 6) AS score, n.events
    FROM @scored_listings@ s
    JOIN @nearby_counts@ n ON n.city = s.city AND n.id = s.id AND n.latitude = s.latitude AND n.longitude = s.longitude
    WHERE s.price IS NOT NULL AND s.final_score IS NOT NULL
)
SELECT * FROM c
WHERE NOT EXISTS (
    SELECT 1 FROM c o
    WHERE o.city = c.city AND o.room_type IS NOT DISTINCT FROM c.room_type
      AND o.price <= c.price AND o.score >= c.score AND o.events <= c.events
      AND (o.price < c.price OR o.score > c.score OR o.events < c.events))
