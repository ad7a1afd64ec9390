-- Scored listings of city 'sf' in the map's shape.
SELECT id, latitude, longitude, name, final_score AS score, city FROM @scored_listings@ s WHERE city = 'sf'
