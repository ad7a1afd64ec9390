-- The ten listings of the same city with most distinct reviewers in common, counted pair by pair.
WITH visits AS (
    SELECT DISTINCT city, CASE WHEN regexp_matches(trim(listing_id, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             THEN TRY_CAST(regexp_extract(trim(listing_id, ' '), '^([+-]?)', 1)
                  || coalesce(nullif(regexp_extract(trim(listing_id, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) END AS id, reviewer_id
    FROM listing_reviews
    WHERE nullif(id, '') IS NOT NULL AND nullif(comments, '') IS NOT NULL AND nullif(reviewer_id, '') IS NOT NULL
),
pairs AS (
    SELECT a.city, a.id, b.id AS other_id, count(*) AS shared
    FROM visits a JOIN visits b ON a.city = b.city AND a.reviewer_id = b.reviewer_id AND a.id <> b.id
    GROUP BY a.city, a.id, b.id
)
SELECT city, id, row_number() OVER (PARTITION BY city, id ORDER BY shared DESC, other_id) AS rank, other_id, shared
FROM pairs
QUALIFY rank <= 10
