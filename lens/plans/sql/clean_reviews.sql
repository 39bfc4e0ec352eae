WITH p AS (
  SELECT review_id, order_id, review_score, review_comment_message,
         {ts:review_creation_date} AS review_creation_date,
         {ts:review_answer_timestamp} AS review_answer_timestamp
  FROM (SELECT DISTINCT * FROM order_reviews)),
m AS (
  SELECT review_id, order_id, review_score,
         CASE WHEN review_comment_message IS NULL
                OR regexp_full_match(review_comment_message, '\s*(nan|NaN)\s*') THEN ''
              ELSE review_comment_message END AS review_comment_message,
       coalesce(review_creation_date, (SELECT v FROM (SELECT review_creation_date AS v, count(*) AS c FROM p WHERE review_creation_date IS NOT NULL GROUP BY 1) ORDER BY c DESC, v LIMIT 1)) AS review_creation_date,
       coalesce(review_answer_timestamp, (SELECT v FROM (SELECT review_answer_timestamp AS v, count(*) AS c FROM p WHERE review_answer_timestamp IS NOT NULL GROUP BY 1) ORDER BY c DESC, v LIMIT 1)) AS review_answer_timestamp
  FROM p)
SELECT review_id, order_id, review_score, review_comment_message, review_creation_date,
       review_answer_timestamp, CAST(length(review_comment_message) AS INTEGER) AS review_length,
       regexp_matches(review_comment_message, '\S') AS has_comment
FROM m
