-- Each cell's events per type and month, and its share of the city's in the year before times the city's of the month.
WITH counts AS (
    SELECT city, x, y, type, year(occur_date) * 12 + month(occur_date) - 1 AS m, count(*) AS n
    FROM @all_event_cells@ e WHERE occur_date IS NOT NULL
    GROUP BY ALL
),
totals AS (SELECT city, type, m, sum(n) AS n FROM counts GROUP BY ALL),
months AS (
    SELECT a.city, a.type, a.m, any_value(a.n) AS now, sum(b.n) AS before
    FROM totals a JOIN totals b ON b.city = a.city AND b.type IS NOT DISTINCT FROM a.type AND b.m BETWEEN a.m - 12 AND a.m - 1
    WHERE a.m >= 12 + (SELECT min(f.m) FROM totals f WHERE f.city = a.city AND f.type IS NOT DISTINCT FROM a.type)
    GROUP BY a.city, a.type, a.m
)
SELECT city, @geohash7_text@ AS cell, type, make_date(m // 12, m % 12 + 1, 1) AS month,
       -90 + (y + 0.5e0) * (180e0 / 131072) AS latitude,
       -180 + (x + 0.5e0) * (360e0 / 262144) AS longitude,
       weight, usual
FROM (
    SELECT t.city, c.x, c.y, t.type, t.m,
           CAST(coalesce(sum(c.n) FILTER (c.m = t.m), 0) AS BIGINT) AS weight,
           CAST(coalesce(sum(c.n) FILTER (c.m < t.m), 0) AS DOUBLE) * any_value(t.now) / any_value(t.before) AS usual
    FROM months t JOIN counts c ON c.city = t.city AND c.type IS NOT DISTINCT FROM t.type AND c.m BETWEEN t.m - 12 AND t.m
    GROUP BY t.city, c.x, c.y, t.type, t.m
) r
