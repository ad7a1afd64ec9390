-- Heat weight of the cell each scored listing position stands in.
SELECT l.city, l.id, l.latitude, l.longitude, l.cell, coalesce(h.weight, 0) AS weight
FROM (SELECT city, id, latitude, longitude, @geohash7_text@ AS cell FROM @listing_cells@ c) l
LEFT JOIN @refreshed_heatmap@ h ON h.city = l.city AND h.cell = l.cell
