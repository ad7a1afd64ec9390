-- Mean of distinct valid ratings per (city, id), scaled to 0.05-4.95.
SELECT city, id, sum(review_scores_rating) / (20e0 * count(*)) AS rating_score, count(*) AS rating_pairs
FROM @valid_ratings@ d
WHERE id IS NOT NULL
GROUP BY city, id
