-- Latest listing rows with a rating, a neighbourhood and a review, scored
-- rating + popularity.
WITH l AS (SELECT * FROM @latest_listings@ x),
r AS (SELECT * FROM @listing_rating@ y),
m AS (SELECT city, neighbourhood, max(number_of_reviews) AS max_number
      FROM l WHERE neighbourhood IS NOT NULL GROUP BY city, neighbourhood)
SELECT l.city, l.id, l.name, l.host_name, l.neighbourhood, l.latitude, l.longitude, l.room_type, l.price,
       l.minimum_nights, l.number_of_reviews,
       r.rating_score + CASE WHEN m.max_number <> 0 THEN 5e0 * l.number_of_reviews / m.max_number END AS final_score
FROM l
JOIN r ON r.city = l.city AND r.id = l.id
JOIN m ON m.city = l.city AND m.neighbourhood = l.neighbourhood
WHERE EXISTS (SELECT 1 FROM @commented_reviews@ v WHERE v.city = l.city AND v.listing_id = l.id)
