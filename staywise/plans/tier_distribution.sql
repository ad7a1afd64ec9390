-- Scored rows and distinct listings per city and tier.
SELECT city, tier, count(*) AS rows, count(DISTINCT id) AS listings
FROM @score_tiers@ t
GROUP BY city, tier
