-- Cleaned reviews whose listing has no cleaned row in the same city.
SELECT city, listing_id, count(*) AS reviews
FROM @commented_reviews@ r
WHERE NOT EXISTS (SELECT 1 FROM @latest_listings@ l WHERE l.city = r.city AND l.id = r.listing_id)
GROUP BY city, listing_id
