-- Score statistics per city and neighbourhood.
SELECT city, neighbourhood, count(DISTINCT id) AS listings, count(*) AS score_rows,
       avg(final_score) AS avg_score, max(final_score) AS max_score
FROM @scored_listings@ s
GROUP BY city, neighbourhood
