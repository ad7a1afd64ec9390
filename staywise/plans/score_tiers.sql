-- Map tier of every scored listing row.
SELECT city, id, final_score,
       CASE WHEN final_score >= 0 AND final_score < 10 THEN CAST(floor(final_score / 2) AS INTEGER) + 1 ELSE 1 END AS tier
FROM @scored_listings@ s
