-- Heat cells over full-load and manifest events.
SELECT city, @geohash7_text@ AS cell,
       -90 + (y + 0.5e0) * (180e0 / 131072) AS latitude,
       -180 + (x + 0.5e0) * (360e0 / 262144) AS longitude,
       count(*) AS weight
FROM @all_event_cells@ c

GROUP BY city, x, y
