-- Heat cells in the map's record shape.
SELECT CAST(latitude AS FLOAT) AS latitude, CAST(longitude AS FLOAT) AS longitude, CAST(weight AS INTEGER) AS weight, city
FROM @full_load_heatmap@ h
