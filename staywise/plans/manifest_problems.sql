-- Manifest entries that cannot be loaded as described.
WITH m AS (SELECT * FROM feed_manifest),
files AS (SELECT DISTINCT file_name FROM feed_files),
checks AS (
    SELECT m.file_name,
           f.file_name IS NULL AS missing_file,
           coalesce(lower(m.header) NOT IN ('true', 'false'), true) AS bad_header,
           coalesce(length(m.delimiter) <> 1, true) AS bad_delimiter,
           coalesce(m.info_type NOT IN ('1', '2'), true) AS bad_type,
           coalesce(NOT (regexp_matches(m.from_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                         AND regexp_matches(m.to_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                         AND TRY_CAST(m.from_date AS DATE) <= TRY_CAST(m.to_date AS DATE)), true) AS bad_window
    FROM m LEFT JOIN files f ON f.file_name = m.file_name
),
valid AS (
    SELECT DISTINCT m.file_name, m.delimiter, lower(m.header) = 'true' AS has_header, m.id_column_name,
           m.occur_date_column_name, m.description_column_name, m.latitude_column_name, m.longitude_column_name
    FROM m JOIN checks c ON c.file_name = m.file_name
    WHERE NOT c.missing_file AND lower(m.header) IN ('true', 'false') AND m.delimiter IS NOT NULL
),
shape AS (
    SELECT v.file_name, v.delimiter, v.has_header,
           max(len(regexp_extract_all(v.delimiter || f.line,
               regexp_escape(v.delimiter) || '("(?:[^"]|"")*"|[^' || regexp_escape(v.delimiter) || ']*)', 1))) AS width,
           max(CASE WHEN f.line_no = 1 THEN list_transform(
               regexp_extract_all(v.delimiter || f.line,
                   regexp_escape(v.delimiter) || '("(?:[^"]|"")*"|[^' || regexp_escape(v.delimiter) || ']*)', 1),
               lambda x: nullif(CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END, '')) END) AS head
    FROM (SELECT DISTINCT file_name, delimiter, has_header FROM valid) v JOIN feed_files f ON f.file_name = v.file_name
    GROUP BY v.file_name, v.delimiter, v.has_header
),
named AS (
    SELECT v.*, CASE WHEN v.has_header THEN s.head
                     ELSE list_transform(range(0, greatest(s.width, 1)), lambda i: '_c' || CAST(i AS VARCHAR)) END AS names
    FROM valid v JOIN shape s ON s.file_name = v.file_name AND s.delimiter = v.delimiter AND s.has_header = v.has_header
)
SELECT DISTINCT file_name, problem FROM (
    SELECT file_name, 'missing_file' AS problem FROM checks WHERE missing_file
    UNION ALL SELECT file_name, 'bad_header' FROM checks WHERE bad_header
    UNION ALL SELECT file_name, 'bad_delimiter' FROM checks WHERE bad_delimiter
    UNION ALL SELECT file_name, 'bad_type' FROM checks WHERE bad_type
    UNION ALL SELECT file_name, 'bad_window' FROM checks WHERE bad_window
    UNION ALL SELECT file_name, 'duplicate_entry' FROM m GROUP BY file_name HAVING count(*) > 1
    UNION ALL SELECT file_name, 'unknown_column' FROM named
    WHERE NOT (coalesce(list_contains(names, id_column_name), false)
               AND coalesce(list_contains(names, occur_date_column_name), false)
               AND coalesce(list_contains(names, description_column_name), false)
               AND coalesce(list_contains(names, latitude_column_name), false)
               AND coalesce(list_contains(names, longitude_column_name), false))
) p
