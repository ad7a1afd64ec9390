-- Heat weights per event class and hour of day; duplicates of an event take their earliest valid hour.
WITH feeds AS (
    SELECT 1 AS type, nullif(latitude, '') AS _latitude, nullif(longitude, '') AS _longitude, min(CASE WHEN regexp_matches(trim(incident_time, ' '), '^([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$') THEN CAST(substr(trim(incident_time, ' '), 1, 2) AS INTEGER) END) AS hour
    FROM incident_reports WHERE incident_date LIKE '20__/__/__'
    GROUP BY nullif(incident_number, ''), incident_date, nullif(incident_description, ''), nullif(latitude, ''), nullif(longitude, '')
    UNION ALL
    SELECT 1 AS type, nullif(latitude, '') AS _latitude, nullif(longitude, '') AS _longitude, min(CASE WHEN regexp_matches(trim(incident_time, ' '), '^([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$') THEN CAST(substr(trim(incident_time, ' '), 1, 2) AS INTEGER) END) AS hour
    FROM incident_history WHERE incident_date LIKE '__/__/20__'
    GROUP BY nullif(incident_number, ''), incident_date, nullif(incident_description, ''), nullif(latitude, ''), nullif(longitude, '')
    UNION ALL
    SELECT 2 AS type, nullif(latitude, '') AS _latitude, nullif(longitude, '') AS _longitude, min(CASE WHEN regexp_matches(trim(substr(opened, 11), ' '), '^(0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AP]M$') THEN hour(strptime(trim(substr(opened, 11), ' '), '%I:%M:%S %p')) END) AS hour
    FROM service_requests WHERE opened LIKE '__/__/20__%'
    GROUP BY nullif(caseid, ''), opened, nullif(Request_type, ''), nullif(latitude, ''), nullif(longitude, '')
),
events AS (
    SELECT 'sf' AS city, type, hour,
           CASE WHEN regexp_matches(trim(_latitude, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(TRY_CAST(TRY_CAST(trim(_latitude, ' ') AS DOUBLE) AS FLOAT) AS DOUBLE) END AS latitude,
           CASE WHEN regexp_matches(trim(_longitude, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(TRY_CAST(TRY_CAST(trim(_longitude, ' ') AS DOUBLE) AS FLOAT) AS DOUBLE) END AS longitude
    FROM feeds
    UNION ALL
    SELECT city_name, TRY_CAST(info_type AS INTEGER), CASE WHEN regexp_matches(trim(substr(_date, 11), ' '), '^([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$') THEN CAST(substr(trim(substr(_date, 11), ' '), 1, 2) AS INTEGER) END, latitude, longitude
    FROM @manifest_records@ r
),
cells AS (
    SELECT *,
           least(greatest(CAST(floor((CASE WHEN longitude >= -180 AND longitude < 180 THEN longitude
                 ELSE ((longitude + 180) % 360 + 360) % 360 - 180 END + 180) / 360 * 262144) AS BIGINT), 0), 262143) AS x,
           least(greatest(CAST(floor((latitude + 90) / 180 * 131072) AS BIGINT), 0), 131071) AS y
    FROM events
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude >= -90 AND latitude < 90
)
SELECT city, @geohash7_text@ AS cell, CASE WHEN type = 1 THEN 'incident' ELSE 'complaint' END AS class, hour,
       -90 + (y + 0.5e0) * (180e0 / 131072) AS latitude,
       -180 + (x + 0.5e0) * (360e0 / 262144) AS longitude,
       count(*) AS weight
FROM cells c
GROUP BY city, x, y, CASE WHEN type = 1 THEN 'incident' ELSE 'complaint' END, hour
