-- Raw rows rejected by the cleaning and feed jobs, per source and first failing reason.
SELECT source, reason, count(*) AS rows FROM (
    SELECT 'listing_snapshots' AS source,
           CASE WHEN CASE WHEN regexp_matches(trim(id, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_extract(trim(id, ' '), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(trim(id, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) END IS NULL THEN 'bad_id'
                WHEN CASE WHEN regexp_matches(trim(number_of_reviews, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_extract(trim(number_of_reviews, ' '), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(trim(number_of_reviews, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END IS NULL THEN 'no_review_count' END AS reason
    FROM listing_snapshots
    UNION ALL
    SELECT 'listing_details', CASE WHEN coalesce(NOT (CASE WHEN regexp_matches(trim(review_scores_rating, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_extract(trim(review_scores_rating, ' '), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(trim(review_scores_rating, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END > 0 AND CASE WHEN regexp_matches(trim(review_scores_rating, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(regexp_extract(trim(review_scores_rating, ' '), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(trim(review_scores_rating, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END < 100), true)
                                   THEN 'bad_rating' END FROM listing_details
    UNION ALL
    SELECT 'listing_reviews', CASE WHEN nullif(id, '') IS NULL THEN 'no_review_id'
                                   WHEN nullif(comments, '') IS NULL THEN 'no_comment' END FROM listing_reviews
    UNION ALL SELECT 'incident_reports' AS source, CASE WHEN nullif(latitude, '') IS NULL OR nullif(longitude, '') IS NULL THEN 'missing_coordinates' WHEN NOT coalesce(nullif(incident_date, '') LIKE '20__/__/__', false) THEN 'bad_date_shape' END AS reason FROM incident_reports
    UNION ALL SELECT 'incident_history' AS source, CASE WHEN nullif(latitude, '') IS NULL OR nullif(longitude, '') IS NULL THEN 'missing_coordinates' WHEN NOT coalesce(nullif(incident_date, '') LIKE '__/__/20__', false) THEN 'bad_date_shape' END AS reason FROM incident_history
    UNION ALL SELECT 'service_requests' AS source, CASE WHEN nullif(latitude, '') IS NULL OR nullif(longitude, '') IS NULL THEN 'missing_coordinates' WHEN NOT coalesce(nullif(opened, '') LIKE '__/__/20__%', false) THEN 'bad_date_shape' END AS reason FROM service_requests
) r WHERE reason IS NOT NULL
GROUP BY source, reason
