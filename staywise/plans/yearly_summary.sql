-- Events per city, type and year, and how many carry both coordinates.
SELECT city, type, CAST(year(occur_date) AS INTEGER) AS year, count(*) AS events,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS located
FROM @all_events@ e
GROUP BY city, type, year(occur_date)
