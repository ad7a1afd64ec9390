-- Scored listings in the map's record shape.
SELECT CAST(id AS VARCHAR) AS id, CAST(latitude AS FLOAT) AS latitude, CAST(longitude AS FLOAT) AS longitude,
       CAST(final_score AS FLOAT) AS score, name, city
FROM @scored_listings@ s
