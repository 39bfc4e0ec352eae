SELECT r.review_score, greatest({days:o.order_estimated_delivery_date,o.order_delivered_customer_date}, 0) AS delay_days,
       count(*) AS reviews
FROM (SELECT DISTINCT * FROM order_reviews) AS r
LEFT JOIN {orders} AS o ON r.order_id = o.order_id
WHERE {days:o.order_estimated_delivery_date,o.order_delivered_customer_date} IS NOT NULL
GROUP BY 1, 2
