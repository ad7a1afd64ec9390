-- Monthly review volume per city.
SELECT city, substr(date, 1, 7) AS month, count(*) AS reviews, count(DISTINCT listing_id) AS listings
FROM @commented_reviews@ r
GROUP BY city, substr(date, 1, 7)
