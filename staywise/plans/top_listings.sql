-- The five best-scored listings of each neighbourhood.
SELECT city, neighbourhood, rank, id, best FROM (
    SELECT city, neighbourhood, id, best,
           CAST(row_number() OVER (PARTITION BY city, neighbourhood ORDER BY best DESC, id ASC) AS INTEGER) AS rank
    FROM (SELECT city, neighbourhood, id, max(final_score) AS best FROM @scored_listings@ s
          WHERE final_score IS NOT NULL GROUP BY city, neighbourhood, id) b
) t WHERE rank <= 5
