WITH s AS (SELECT order_id, avg(CAST(review_score AS DOUBLE)) AS order_score
           FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY order_id)
SELECT l.seller_id, count(*) AS lines, count(DISTINCT l.order_id) AS orders,
       CAST(sum(l.revenue) AS DECIMAL(23,2)) AS revenue,
       avg(CASE WHEN l.order_delivered_customer_date IS NOT NULL THEN CAST(l.delivery_days AS DOUBLE) END) AS avg_delivery_days,
       100.0 * avg(CASE WHEN l.order_delivered_customer_date IS NOT NULL
                        THEN CASE WHEN coalesce(l.delay_days > 0, false) THEN 1.0 ELSE 0.0 END END) AS late_pct,
       avg(s.order_score) AS avg_review_score
FROM {order_lines} AS l LEFT JOIN s ON l.order_id = s.order_id
GROUP BY l.seller_id
