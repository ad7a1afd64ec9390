-- Distinct (city, id, listing_url, rating) detail rows with 0 <= rating <= 100.
WITH typed AS (
    SELECT
        city,
        CASE WHEN regexp_matches(trim(id, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             THEN TRY_CAST(regexp_extract(trim(id, ' '), '^([+-]?)', 1)
                  || coalesce(nullif(regexp_extract(trim(id, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) END AS id,
        nullif(listing_url, '') AS listing_url,
        CASE WHEN regexp_matches(trim(review_scores_rating, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             THEN TRY_CAST(regexp_extract(trim(review_scores_rating, ' '), '^([+-]?)', 1)
                  || coalesce(nullif(regexp_extract(trim(review_scores_rating, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END
            AS review_scores_rating
    FROM listing_details
)
SELECT DISTINCT city, id, listing_url, review_scores_rating
FROM typed
WHERE review_scores_rating >= 0 AND review_scores_rating <= 100
