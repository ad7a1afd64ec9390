-- Fixed-feed full load together with manifest-loaded events, repeats kept.
SELECT id, occur_date, description, city, type, latitude, longitude FROM @full_load_events@ a
UNION ALL
SELECT id, occur_date, description, city, type, latitude, longitude FROM @manifest_events@ b
