-- Listings with several tied latest rows.
SELECT city, id, count(*) AS rows, count(DISTINCT price) AS prices, count(DISTINCT neighbourhood) AS neighbourhoods
FROM @latest_listings@ x
GROUP BY city, id
HAVING count(*) > 1
