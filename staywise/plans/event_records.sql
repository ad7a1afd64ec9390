-- Located full-load events in the map's pop-up record shape.
SELECT id, occur_date AS date, description, city, CAST(latitude AS FLOAT) AS latitude, CAST(longitude AS FLOAT) AS longitude
FROM @full_load_events@ e WHERE latitude IS NOT NULL AND longitude IS NOT NULL
