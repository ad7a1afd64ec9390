-- Per manifest entry whose file exists: data records read, distinct records, rejected
-- for missing coordinates or for the date window, and loaded.
WITH m AS (
    SELECT DISTINCT file_name, city_name, info_type, header, delimiter, id_column_name, occur_date_column_name,
           description_column_name, latitude_column_name, longitude_column_name, from_date, to_date, date_format
    FROM feed_manifest
),
lines AS (
    SELECT m.*, f.line_no, lower(m.header) = 'true' AS has_header,
           list_transform(
               regexp_extract_all(m.delimiter || f.line,
                   regexp_escape(m.delimiter) || '("(?:[^"]|"")*"|[^' || regexp_escape(m.delimiter) || ']*)', 1),
               lambda x: nullif(CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END, '')
           ) AS fields
    FROM feed_files f JOIN m ON f.file_name = m.file_name
),
heads AS (SELECT file_name, delimiter, fields AS header_fields FROM lines WHERE has_header AND line_no = 1),
records AS (
    SELECT l.*, h.header_fields FROM lines l LEFT JOIN heads h ON h.file_name = l.file_name AND h.delimiter = l.delimiter
    WHERE NOT (l.has_header AND l.line_no = 1)
),
raw AS (
    SELECT DISTINCT file_name, city_name, info_type, header, delimiter, id_column_name, occur_date_column_name,
           description_column_name, latitude_column_name, longitude_column_name, from_date, to_date, date_format,
           CASE WHEN has_header THEN fields[list_position(header_fields, id_column_name)] WHEN regexp_matches(id_column_name, '^_c[0-9]+$') THEN fields[CAST(substr(id_column_name, 3) AS INTEGER) + 1] END AS _id,
           CASE WHEN has_header THEN fields[list_position(header_fields, occur_date_column_name)] WHEN regexp_matches(occur_date_column_name, '^_c[0-9]+$') THEN fields[CAST(substr(occur_date_column_name, 3) AS INTEGER) + 1] END AS _date,
           CASE WHEN has_header THEN fields[list_position(header_fields, description_column_name)] WHEN regexp_matches(description_column_name, '^_c[0-9]+$') THEN fields[CAST(substr(description_column_name, 3) AS INTEGER) + 1] END AS _description,
           CASE WHEN has_header THEN fields[list_position(header_fields, latitude_column_name)] WHEN regexp_matches(latitude_column_name, '^_c[0-9]+$') THEN fields[CAST(substr(latitude_column_name, 3) AS INTEGER) + 1] END AS _latitude,
           CASE WHEN has_header THEN fields[list_position(header_fields, longitude_column_name)] WHEN regexp_matches(longitude_column_name, '^_c[0-9]+$') THEN fields[CAST(substr(longitude_column_name, 3) AS INTEGER) + 1] END AS _longitude
    FROM records
),
typed AS (
    SELECT *,
           CASE WHEN regexp_matches(substr(_date, 1, 10),
                    '^' || replace(replace(replace(coalesce(date_format, 'yyyy-MM-dd'), 'yyyy', '[0-9]{4}'),
                                           'MM', '[0-9]{2}'), 'dd', '[0-9]{2}') || '$')
                THEN TRY_CAST(substr(_date, strpos(coalesce(date_format, 'yyyy-MM-dd'), 'yyyy'), 4) || '-'
                              || substr(_date, strpos(coalesce(date_format, 'yyyy-MM-dd'), 'MM'), 2) || '-'
                              || substr(_date, strpos(coalesce(date_format, 'yyyy-MM-dd'), 'dd'), 2) AS DATE)
           END AS occur_date,
           CASE WHEN regexp_matches(trim(_latitude, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(TRY_CAST(TRY_CAST(trim(_latitude, ' ') AS DOUBLE) AS FLOAT) AS DOUBLE) END AS latitude,
           CASE WHEN regexp_matches(trim(_longitude, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(TRY_CAST(TRY_CAST(trim(_longitude, ' ') AS DOUBLE) AS FLOAT) AS DOUBLE) END AS longitude,
           CASE WHEN regexp_matches(from_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(from_date AS DATE) END AS lo,
           CASE WHEN regexp_matches(to_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(to_date AS DATE) END AS hi
    FROM raw
),
read_counts AS (
    SELECT file_name, city_name, info_type, header, delimiter, id_column_name, occur_date_column_name,
           description_column_name, latitude_column_name, longitude_column_name, from_date, to_date, date_format,
           count(*) AS records
    FROM records
    GROUP BY ALL
),
outcome AS (
    SELECT file_name, city_name, info_type, header, delimiter, id_column_name, occur_date_column_name,
           description_column_name, latitude_column_name, longitude_column_name, from_date, to_date, date_format,
           count(*) AS distinct_records,
           count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS missing_coordinates,
           count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL
                            AND NOT coalesce(occur_date >= lo AND occur_date <= hi, false)) AS out_of_window,
           count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL
                            AND coalesce(occur_date >= lo AND occur_date <= hi, false)) AS loaded
    FROM typed
    GROUP BY ALL
)
SELECT m.file_name, coalesce(r.records, 0) AS records, coalesce(o.distinct_records, 0) AS distinct_records,
       coalesce(o.missing_coordinates, 0) AS missing_coordinates, coalesce(o.out_of_window, 0) AS out_of_window,
       coalesce(o.loaded, 0) AS loaded
FROM m
LEFT JOIN read_counts r ON r.file_name = m.file_name AND r.city_name = m.city_name AND r.info_type = m.info_type
     AND r.header = m.header AND r.delimiter = m.delimiter AND r.id_column_name = m.id_column_name
     AND r.occur_date_column_name = m.occur_date_column_name AND r.description_column_name = m.description_column_name
     AND r.latitude_column_name = m.latitude_column_name AND r.longitude_column_name = m.longitude_column_name
     AND r.from_date = m.from_date AND r.to_date = m.to_date AND r.date_format IS NOT DISTINCT FROM m.date_format
LEFT JOIN outcome o ON o.file_name = m.file_name AND o.city_name = m.city_name AND o.info_type = m.info_type
     AND o.header = m.header AND o.delimiter = m.delimiter AND o.id_column_name = m.id_column_name
     AND o.occur_date_column_name = m.occur_date_column_name AND o.description_column_name = m.description_column_name
     AND o.latitude_column_name = m.latitude_column_name AND o.longitude_column_name = m.longitude_column_name
     AND o.from_date = m.from_date AND o.to_date = m.to_date AND o.date_format IS NOT DISTINCT FROM m.date_format
WHERE m.file_name IN (SELECT file_name FROM feed_files)
