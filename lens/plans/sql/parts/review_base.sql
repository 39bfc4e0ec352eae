(SELECT r.review_id, r.order_id, r.review_score,
        lower(coalesce(r.review_comment_message, '')) AS message,
        v.order_value,
        CASE WHEN {days:o.order_estimated_delivery_date,o.order_delivered_customer_date} IS NOT NULL
             THEN greatest({days:o.order_estimated_delivery_date,o.order_delivered_customer_date}, 0) END AS delay_days
 FROM (SELECT DISTINCT * FROM order_reviews) AS r
 LEFT JOIN {orders} AS o ON r.order_id = o.order_id
 LEFT JOIN (SELECT order_id, CAST(sum(price) AS DECIMAL(22,2)) AS order_value FROM {items} GROUP BY order_id) AS v
        ON r.order_id = v.order_id)
