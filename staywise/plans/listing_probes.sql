-- Distinct positions of scored listings.
SELECT DISTINCT city, latitude, longitude FROM @scored_listings@ s WHERE latitude IS NOT NULL AND longitude IS NOT NULL
