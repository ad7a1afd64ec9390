-- Unified events with the historical feed cut before 2018-01-01.
SELECT id, occur_date, description, city, type,
       CASE WHEN type = 1 THEN 'incident' ELSE 'complaint' END AS class, latitude, longitude
FROM (
    SELECT * FROM @historical_incident_events@ b WHERE occur_date < DATE '2018-01-01'
    UNION ALL SELECT * FROM @current_incident_events@ a
    UNION ALL SELECT * FROM @complaint_events@ c
) e
