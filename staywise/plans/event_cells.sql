-- Every encodable full-load event with its precision-7 cell and centre.
SELECT id, occur_date, city, type, latitude, longitude, @geohash7_text@ AS cell,
       -90 + (y + 0.5e0) * (180e0 / 131072) AS cell_latitude,
       -180 + (x + 0.5e0) * (360e0 / 262144) AS cell_longitude
FROM @full_load_cells@ c
