-- Cleaned listing keys without any scored row, with the missing inputs.
WITH l AS (SELECT * FROM @latest_listings@ x),
keys AS (SELECT city, id, bool_and(neighbourhood IS NULL) AS no_neighbourhood FROM l GROUP BY city, id),
s AS (SELECT DISTINCT city, id FROM @scored_listings@ y)
SELECT k.city, k.id,
       NOT EXISTS (SELECT 1 FROM @valid_ratings@ d WHERE d.city = k.city AND d.id = k.id) AS no_rating,
       k.no_neighbourhood,
       NOT EXISTS (SELECT 1 FROM @commented_reviews@ r WHERE r.city = k.city AND r.listing_id = k.id) AS no_review
FROM keys k
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.city = k.city AND s.id = k.id)
