-- Events of the publisher files listed in the manifest, inside each entry's window.
SELECT file_name, _id AS id, occur_date, _description AS description, city_name AS city,
       TRY_CAST(info_type AS INTEGER) AS type, latitude, longitude
FROM @manifest_records@ r
