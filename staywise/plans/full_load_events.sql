-- The three fixed feeds as one classed event table, repeats kept.
SELECT id, occur_date, description, city, type,
       CASE WHEN type = 1 THEN 'incident' ELSE 'complaint' END AS class, latitude, longitude
FROM (
    SELECT * FROM @current_incident_events@ a
    UNION ALL SELECT * FROM @historical_incident_events@ b
    UNION ALL SELECT * FROM @complaint_events@ c
) e
