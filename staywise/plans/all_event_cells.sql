-- Encodable events of both sources with precision-7 cell indices.
SELECT *,
       least(greatest(CAST(floor((CASE WHEN longitude >= -180 AND longitude < 180 THEN longitude
             ELSE ((longitude + 180) % 360 + 360) % 360 - 180 END + 180) / 360 * 262144) AS BIGINT), 0), 262143) AS x,
       least(greatest(CAST(floor((latitude + 90) / 180 * 131072) AS BIGINT), 0), 131071) AS y
FROM @all_events@ e
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude >= -90 AND latitude < 90
