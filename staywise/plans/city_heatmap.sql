-- Heat cells of the full load for city 'sf'.
SELECT city, @geohash7_text@ AS cell,
       -90 + (y + 0.5e0) * (180e0 / 131072) AS latitude,
       -180 + (x + 0.5e0) * (360e0 / 262144) AS longitude,
       count(*) AS weight
FROM @full_load_cells@ c
WHERE city = 'sf'
GROUP BY city, x, y
