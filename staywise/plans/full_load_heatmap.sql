-- Heat cells of the fixed-feed full load: events per city and precision-7
-- geohash, with the cell centre.
WITH located AS (
    SELECT city,
           least(greatest(CAST(floor((CASE WHEN longitude >= -180 AND longitude < 180 THEN longitude
                 ELSE ((longitude + 180) % 360 + 360) % 360 - 180 END + 180) / 360 * 262144) AS BIGINT), 0), 262143) AS x,
           least(greatest(CAST(floor((latitude + 90) / 180 * 131072) AS BIGINT), 0), 131071) AS y
    FROM @full_load_events@ e
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude >= -90 AND latitude < 90
),
counts AS (SELECT city, x, y, count(*) AS weight FROM located GROUP BY city, x, y)
SELECT city,
       substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((x >> 17) & 1) << 4) + (((y >> 16) & 1) << 3) + (((x >> 16) & 1) << 2) + (((y >> 15) & 1) << 1) + (((x >> 15) & 1) << 0) AS INTEGER) + 1, 1)
       || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((y >> 14) & 1) << 4) + (((x >> 14) & 1) << 3) + (((y >> 13) & 1) << 2) + (((x >> 13) & 1) << 1) + (((y >> 12) & 1) << 0) AS INTEGER) + 1, 1)
       || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((x >> 12) & 1) << 4) + (((y >> 11) & 1) << 3) + (((x >> 11) & 1) << 2) + (((y >> 10) & 1) << 1) + (((x >> 10) & 1) << 0) AS INTEGER) + 1, 1)
       || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((y >> 9) & 1) << 4) + (((x >> 9) & 1) << 3) + (((y >> 8) & 1) << 2) + (((x >> 8) & 1) << 1) + (((y >> 7) & 1) << 0) AS INTEGER) + 1, 1)
       || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((x >> 7) & 1) << 4) + (((y >> 6) & 1) << 3) + (((x >> 6) & 1) << 2) + (((y >> 5) & 1) << 1) + (((x >> 5) & 1) << 0) AS INTEGER) + 1, 1)
       || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((y >> 4) & 1) << 4) + (((x >> 4) & 1) << 3) + (((y >> 3) & 1) << 2) + (((x >> 3) & 1) << 1) + (((y >> 2) & 1) << 0) AS INTEGER) + 1, 1)
       || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((((x >> 2) & 1) << 4) + (((y >> 1) & 1) << 3) + (((x >> 1) & 1) << 2) + (((y >> 0) & 1) << 1) + (((x >> 0) & 1) << 0) AS INTEGER) + 1, 1) AS cell,
       -90 + (y + 0.5e0) * (180e0 / 131072) AS latitude,
       -180 + (x + 0.5e0) * (360e0 / 262144) AS longitude,
       weight
FROM counts
