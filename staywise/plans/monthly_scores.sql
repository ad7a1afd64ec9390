-- Each month scored on its own: its snapshots, and the ratings and reviews known by then.
WITH typed AS (
    SELECT
        city,
        CASE WHEN regexp_matches(trim(id, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             THEN TRY_CAST(regexp_extract(trim(id, ' '), '^([+-]?)', 1)
                  || coalesce(nullif(regexp_extract(trim(id, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) END AS id,
        nullif(name, '') AS name,
        nullif(host_name, '') AS host_name,
        nullif(neighbourhood, '') AS neighbourhood,
        CASE WHEN regexp_matches(trim(latitude, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
             THEN TRY_CAST(trim(latitude, ' ') AS DOUBLE) END AS latitude,
        CASE WHEN regexp_matches(trim(longitude, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
             THEN TRY_CAST(trim(longitude, ' ') AS DOUBLE) END AS longitude,
        nullif(room_type, '') AS room_type,
        CASE WHEN regexp_matches(trim(price, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             THEN TRY_CAST(regexp_extract(trim(price, ' '), '^([+-]?)', 1)
                  || coalesce(nullif(regexp_extract(trim(price, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS price,
        CASE WHEN regexp_matches(trim(minimum_nights, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             THEN TRY_CAST(regexp_extract(trim(minimum_nights, ' '), '^([+-]?)', 1)
                  || coalesce(nullif(regexp_extract(trim(minimum_nights, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END
            AS minimum_nights,
        CASE WHEN regexp_matches(trim(number_of_reviews, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             THEN TRY_CAST(regexp_extract(trim(number_of_reviews, ' '), '^([+-]?)', 1)
                  || coalesce(nullif(regexp_extract(trim(number_of_reviews, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END
            AS number_of_reviews,
        regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.csv$', 1) AS month
    FROM listing_snapshots
),
l AS (
    SELECT DISTINCT * FROM typed t
    WHERE id IS NOT NULL AND month <> ''
      AND number_of_reviews = (SELECT max(number_of_reviews) FROM typed u WHERE u.city = t.city AND u.id = t.id AND u.month = t.month)
),
d AS (
    SELECT
        city,
        CASE WHEN regexp_matches(trim(id, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             THEN TRY_CAST(regexp_extract(trim(id, ' '), '^([+-]?)', 1)
                  || coalesce(nullif(regexp_extract(trim(id, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) END AS id,
        nullif(listing_url, '') AS listing_url,
        CASE WHEN regexp_matches(trim(review_scores_rating, ' '), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
             THEN TRY_CAST(regexp_extract(trim(review_scores_rating, ' '), '^([+-]?)', 1)
                  || coalesce(nullif(regexp_extract(trim(review_scores_rating, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END
            AS review_scores_rating,
        regexp_extract(source_file, '([0-9]{4}-[0-9]{2})\.csv$', 1) AS month
    FROM listing_details
),
rated AS (
    SELECT city, id, month, sum(rating) / (20e0 * count(*)) AS rating
    FROM (SELECT DISTINCT k.city, k.id, k.month, d.listing_url, d.review_scores_rating AS rating
          FROM (SELECT DISTINCT city, id, month FROM l) k
          JOIN d ON d.city = k.city AND d.id = k.id AND d.month <> '' AND d.month <= k.month
          WHERE d.review_scores_rating > 0 AND d.review_scores_rating < 100) x
    GROUP BY city, id, month
),
busiest AS (SELECT city, month, neighbourhood, max(number_of_reviews) AS most FROM l WHERE neighbourhood IS NOT NULL GROUP BY ALL),
s AS (
    SELECT l.city, l.id, l.month, max(r.rating + CASE WHEN b.most <> 0 THEN 5e0 * l.number_of_reviews / b.most END) AS final_score
    FROM l
    JOIN busiest b ON b.city = l.city AND b.month = l.month AND b.neighbourhood = l.neighbourhood
    JOIN rated r ON r.city = l.city AND r.id = l.id AND r.month = l.month
    WHERE EXISTS (SELECT 1 FROM @commented_reviews@ v
                  WHERE v.city = l.city AND v.listing_id = l.id AND substr(v.date, 1, 7) <= l.month)
    GROUP BY l.city, l.id, l.month
)
SELECT city, id, month, final_score,
       final_score - lag(final_score) OVER (PARTITION BY city, id ORDER BY month) AS change
FROM s
