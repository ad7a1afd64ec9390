-- The 60 events nearest to (37.775, -122.434) in planar degrees.
SELECT rank, id, occur_date, description, city, type, latitude, longitude, distance FROM (
    SELECT *, CAST(row_number() OVER (ORDER BY distance, type NULLS LAST, id NULLS LAST, occur_date NULLS LAST,
                   description NULLS LAST, latitude NULLS LAST, longitude NULLS LAST) AS INTEGER) AS rank
    FROM (SELECT *, sqrt((latitude - 37.775e0) ** 2 + (longitude - -122.434e0) ** 2) AS distance
          FROM @all_events@ e WHERE latitude IS NOT NULL AND longitude IS NOT NULL) d
) t WHERE rank <= 60
