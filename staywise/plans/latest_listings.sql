-- Latest listing rows per (city, id): typed snapshots at the id's highest
-- review count, distinct over the eleven output columns (correlated form).
WITH typed AS (
    SELECT
        city,
        CASE WHEN regexp_matches(trim(id, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             THEN TRY_CAST(regexp_extract(trim(id, ' '), '^([+-]?)', 1)
                  || coalesce(nullif(regexp_extract(trim(id, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) END AS id,
        nullif(name, '') AS name,
        nullif(host_name, '') AS host_name,
        nullif(neighbourhood, '') AS neighbourhood,
        CASE WHEN regexp_matches(trim(latitude, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
             THEN TRY_CAST(trim(latitude, ' ') AS DOUBLE) END AS latitude,
        CASE WHEN regexp_matches(trim(longitude, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
             THEN TRY_CAST(trim(longitude, ' ') AS DOUBLE) END AS longitude,
        nullif(room_type, '') AS room_type,
        CASE WHEN regexp_matches(trim(price, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             THEN TRY_CAST(regexp_extract(trim(price, ' '), '^([+-]?)', 1)
                  || coalesce(nullif(regexp_extract(trim(price, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS price,
        CASE WHEN regexp_matches(trim(minimum_nights, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             THEN TRY_CAST(regexp_extract(trim(minimum_nights, ' '), '^([+-]?)', 1)
                  || coalesce(nullif(regexp_extract(trim(minimum_nights, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END
            AS minimum_nights,
        CASE WHEN regexp_matches(trim(number_of_reviews, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             THEN TRY_CAST(regexp_extract(trim(number_of_reviews, ' '), '^([+-]?)', 1)
                  || coalesce(nullif(regexp_extract(trim(number_of_reviews, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END
            AS number_of_reviews
    FROM listing_snapshots
)
SELECT DISTINCT city, id, name, host_name, neighbourhood, latitude, longitude, room_type, price,
       minimum_nights, number_of_reviews
FROM typed t
WHERE id IS NOT NULL
  AND number_of_reviews = (SELECT max(number_of_reviews) FROM typed u WHERE u.city = t.city AND u.id = t.id)
