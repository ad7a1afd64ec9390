-- Share of scored listing positions in the hottest tenth of their city's cells.
WITH h AS (SELECT * FROM @refreshed_heatmap@ r),
hot AS (
    SELECT city, cell FROM h
    WHERE 10 * (SELECT count(*) FROM h o WHERE o.city = h.city AND o.weight >= h.weight)
          <= (SELECT count(*) FROM h o WHERE o.city = h.city)
),
p AS (
    SELECT DISTINCT s.city, s.neighbourhood, s.id, s.latitude, s.longitude, l.cell
    FROM @scored_listings@ s
    JOIN @listing_cell_weights@ l ON l.city = s.city AND l.id = s.id AND l.latitude = s.latitude AND l.longitude = s.longitude
)
SELECT p.city, p.neighbourhood, count(*) AS probes, count(hot.cell) AS hot_probes,
       CASE WHEN p.city IN (SELECT city FROM h) THEN count(hot.cell) / CAST(count(*) AS DOUBLE) END AS exposure
FROM p LEFT JOIN hot ON hot.city = p.city AND hot.cell = p.cell
GROUP BY p.city, p.neighbourhood
