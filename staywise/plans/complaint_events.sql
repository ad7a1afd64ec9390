-- Events of the 311 complaint feed.
SELECT _id AS id,
       CAST(try_strptime(substr(_date, 1, 10), '%m/%d/%Y') AS DATE) AS occur_date,
       _description AS description,
       'sf' AS city,
       CAST(2 AS INTEGER) AS type,
       CASE WHEN regexp_matches(trim(_latitude, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(TRY_CAST(TRY_CAST(trim(_latitude, ' ') AS DOUBLE) AS FLOAT) AS DOUBLE) END AS latitude,
       CASE WHEN regexp_matches(trim(_longitude, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(TRY_CAST(TRY_CAST(trim(_longitude, ' ') AS DOUBLE) AS FLOAT) AS DOUBLE) END AS longitude
FROM (
    SELECT DISTINCT nullif(caseid, '') AS _id, nullif(opened, '') AS _date, nullif(Request_type, '') AS _description,
           nullif(latitude, '') AS _latitude, nullif(longitude, '') AS _longitude
    FROM service_requests
) r
WHERE _latitude IS NOT NULL AND _longitude IS NOT NULL AND _date LIKE '__/__/20__%'
