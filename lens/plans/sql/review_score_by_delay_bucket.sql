WITH d AS (SELECT r.review_score,
                  greatest({days:o.order_estimated_delivery_date,o.order_delivered_customer_date}, 0) AS delay_days
           FROM (SELECT DISTINCT * FROM order_reviews) AS r
           LEFT JOIN {orders} AS o ON r.order_id = o.order_id),
b AS (SELECT review_score, CASE WHEN delay_days > 0 AND delay_days <= 2 THEN 1
                                WHEN delay_days > 2 AND delay_days <= 5 THEN 2
                                WHEN delay_days > 5 AND delay_days <= 10 THEN 3
                                WHEN delay_days > 10 THEN 4 END AS bucket_no
      FROM d),
names AS (SELECT * FROM (VALUES (1, '0–2d'), (2, '3–5d'), (3, '6–10d'), (4, '>10d')) AS t(bucket_no, delay_bucket))
SELECT n.bucket_no, n.delay_bucket, avg(CAST(b.review_score AS DOUBLE)) AS mean_score,
       count(b.review_score) AS reviews
FROM names AS n LEFT JOIN b ON n.bucket_no = b.bucket_no
GROUP BY 1, 2
