-- Events within 500 m of (37.775, -122.434) dated 2018-01-01 to 2018-12-31, any city.
SELECT * FROM (
    SELECT id, occur_date, description, city, type, latitude, longitude,
           2 * 6371008.8e0 * asin(sqrt(least(greatest(pow(sin((radians(latitude) - radians(37.775e0)) / 2), 2) + cos(radians(37.775e0)) * cos(radians(latitude)) * pow(sin(radians(longitude - -122.434e0) / 2), 2), 0e0), 1e0))) AS distance_m
    FROM @all_events@ e
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
      AND occur_date >= DATE '2018-01-01' AND occur_date <= DATE '2018-12-31'
) d WHERE distance_m <= 500
