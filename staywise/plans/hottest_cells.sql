-- The ten heaviest cells of each city, ties by cell text.
SELECT city, rank, cell, latitude, longitude, weight FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY weight DESC, cell ASC) AS INTEGER) AS rank
    FROM @refreshed_heatmap@ h
) t WHERE rank <= 10
