WITH box_input AS (
  SELECT review_score, CAST(length(msg) AS DOUBLE) AS len
  FROM (SELECT review_score,
               CASE WHEN review_comment_message IS NULL
                      OR regexp_full_match(review_comment_message, '\s*(nan|NaN)\s*') THEN ''
                    ELSE review_comment_message END AS msg
        FROM (SELECT DISTINCT * FROM order_reviews))
  WHERE length(msg) > 0)
SELECT review_score, n, min, q1, median, q3, max, CAST(whisker_low AS DOUBLE) AS whisker_low,
       CAST(whisker_high AS DOUBLE) AS whisker_high, outliers
FROM {box}
