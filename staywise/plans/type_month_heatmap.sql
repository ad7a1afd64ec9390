-- Heat weights per event type and calendar month.
SELECT city, @geohash7_text@ AS cell, type, CAST(date_trunc('month', occur_date) AS DATE) AS month, count(*) AS weight
FROM @all_event_cells@ c
GROUP BY city, x, y, type, date_trunc('month', occur_date)
