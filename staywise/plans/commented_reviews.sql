-- Distinct (city, listing_id, date, comments) of reviews with a review id and a comment.
SELECT DISTINCT
    city,
    CASE WHEN regexp_matches(trim(listing_id, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
         THEN TRY_CAST(regexp_extract(trim(listing_id, ' '), '^([+-]?)', 1)
              || coalesce(nullif(regexp_extract(trim(listing_id, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) END
        AS listing_id,
    nullif(date, '') AS date,
    comments
FROM listing_reviews
WHERE nullif(id, '') IS NOT NULL AND nullif(comments, '') IS NOT NULL
