-- Heatmaps at precisions 5, 6 and 7; coarser cells are prefixes of the precision-7 cell.
WITH c AS (SELECT city, x, y, @geohash7_text@ AS cell FROM @all_event_cells@ e)
SELECT city, 7 AS precision, cell, -90 + (y + 0.5e0) * (180e0 / 131072) AS latitude,
       -180 + (x + 0.5e0) * (360e0 / 262144) AS longitude, count(*) AS weight
FROM c GROUP BY city, cell, x, y
UNION ALL
SELECT city, 6, left(cell, 6), -90 + ((y >> 2) + 0.5e0) * (180e0 / 32768), -180 + ((x >> 3) + 0.5e0) * (360e0 / 32768),
       count(*)
FROM c GROUP BY city, left(cell, 6), x >> 3, y >> 2
UNION ALL
SELECT city, 5, left(cell, 5), -90 + ((y >> 5) + 0.5e0) * (180e0 / 4096), -180 + ((x >> 5) + 0.5e0) * (360e0 / 8192),
       count(*)
FROM c GROUP BY city, left(cell, 5), x >> 5, y >> 5
