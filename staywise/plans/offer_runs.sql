-- Longest runs of successive dumps in which a listing's attribute kept its value.
WITH typed AS (
    SELECT
        city,
        CASE WHEN regexp_matches(trim(id, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             THEN TRY_CAST(regexp_extract(trim(id, ' '), '^([+-]?)', 1)
                  || coalesce(nullif(regexp_extract(trim(id, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) END AS id,
        nullif(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.csv$', 1), '') AS month,
        nullif(name, '') AS name,
        nullif(host_name, '') AS host_name,
        nullif(neighbourhood, '') AS neighbourhood,
        nullif(room_type, '') AS room_type,
        CASE WHEN regexp_matches(trim(price, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             THEN TRY_CAST(regexp_extract(trim(price, ' '), '^([+-]?)', 1)
                  || coalesce(nullif(regexp_extract(trim(price, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS price,
        CASE WHEN regexp_matches(trim(minimum_nights, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             THEN TRY_CAST(regexp_extract(trim(minimum_nights, ' '), '^([+-]?)', 1)
                  || coalesce(nullif(regexp_extract(trim(minimum_nights, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS minimum_nights
    FROM listing_snapshots
),
k AS (SELECT * FROM typed WHERE id IS NOT NULL AND month IS NOT NULL),
dumps AS (SELECT city, month, row_number() OVER (PARTITION BY city ORDER BY month) AS n FROM (SELECT DISTINCT city, month FROM k) d),
offers AS (
    SELECT k.city, id, n, k.month, min(name) AS name, min(host_name) AS host_name, min(neighbourhood) AS neighbourhood,
           min(room_type) AS room_type, min(price) AS price, min(minimum_nights) AS minimum_nights
    FROM k JOIN dumps ON dumps.city = k.city AND dumps.month = k.month
    GROUP BY k.city, id, n, k.month
),
attributes AS (
    SELECT city, id, n, month, 'name' AS attribute, name AS value FROM offers
    UNION ALL SELECT city, id, n, month, 'host_name', host_name FROM offers
    UNION ALL SELECT city, id, n, month, 'neighbourhood', neighbourhood FROM offers
    UNION ALL SELECT city, id, n, month, 'room_type', room_type FROM offers
    UNION ALL SELECT city, id, n, month, 'price', CAST(price AS VARCHAR) FROM offers
    UNION ALL SELECT city, id, n, month, 'minimum_nights', CAST(minimum_nights AS VARCHAR) FROM offers
),
runs AS (
    SELECT city, id, attribute, value, min(month) AS from_month, max(month) AS to_month, max(n) AS last
    FROM (SELECT *, n - row_number() OVER (PARTITION BY city, id, attribute, value ORDER BY n) AS island FROM attributes) a
    GROUP BY city, id, attribute, value, island
)
SELECT city, id, attribute, value, from_month, to_month,
       CASE WHEN NOT EXISTS (SELECT 1 FROM dumps d WHERE d.city = r.city AND d.n = r.last + 1) THEN NULL
            WHEN EXISTS (SELECT 1 FROM offers o WHERE o.city = r.city AND o.id = r.id AND o.n = r.last + 1) THEN 'changed'
            ELSE 'removed' END AS ended
FROM runs r
