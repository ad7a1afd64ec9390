-- Listing scores accepting ratings of 0 and 100; tiers clamped at 5.
WITH l AS (SELECT * FROM @latest_listings@ x),
r AS (SELECT city, id, sum(review_scores_rating) / (20e0 * count(*)) AS rating_score
      FROM @inclusive_ratings@ d WHERE id IS NOT NULL GROUP BY city, id),
m AS (SELECT city, neighbourhood, max(number_of_reviews) AS max_number
      FROM l WHERE neighbourhood IS NOT NULL GROUP BY city, neighbourhood),
s AS (
    SELECT l.city, l.id, l.neighbourhood, l.number_of_reviews,
           r.rating_score + CASE WHEN m.max_number <> 0 THEN 5e0 * l.number_of_reviews / m.max_number END AS final_score
    FROM l JOIN r ON r.city = l.city AND r.id = l.id
    JOIN m ON m.city = l.city AND m.neighbourhood = l.neighbourhood
    WHERE EXISTS (SELECT 1 FROM @commented_reviews@ v WHERE v.city = l.city AND v.listing_id = l.id)
)
SELECT *, CASE WHEN final_score >= 0 THEN least(CAST(floor(final_score / 2) AS INTEGER) + 1, 5) ELSE 1 END AS tier FROM s
