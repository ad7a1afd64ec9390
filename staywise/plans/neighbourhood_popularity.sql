-- Each latest listing row's review count relative to its neighbourhood's maximum.
WITH l AS (SELECT * FROM @latest_listings@ x WHERE neighbourhood IS NOT NULL),
m AS (SELECT city, neighbourhood, max(number_of_reviews) AS max_number FROM l GROUP BY city, neighbourhood)
SELECT l.city, l.id, l.neighbourhood, l.number_of_reviews, m.max_number,
       CASE WHEN m.max_number <> 0 THEN 5e0 * l.number_of_reviews / m.max_number END AS popularity
FROM l JOIN m ON l.city = m.city AND l.neighbourhood = m.neighbourhood
