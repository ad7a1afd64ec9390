-- Heat cells of events dated 2018-01-01 to 2018-12-31.
SELECT city, @geohash7_text@ AS cell,
       -90 + (y + 0.5e0) * (180e0 / 131072) AS latitude,
       -180 + (x + 0.5e0) * (360e0 / 262144) AS longitude,
       count(*) AS weight
FROM @all_event_cells@ c
WHERE occur_date >= DATE '2018-01-01' AND occur_date <= DATE '2018-12-31'
GROUP BY city, x, y
