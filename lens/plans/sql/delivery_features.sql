WITH o AS (SELECT * FROM {orders}
           WHERE order_status = 'delivered' AND order_approved_at IS NOT NULL
             AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL),
i AS (SELECT order_id, arg_min(seller_id, order_item_id) AS seller_id, count(*) AS n_items,
             sum(freight_value) AS freight_sum
      FROM {items} GROUP BY order_id),
p AS (SELECT order_id, sum(payment_value) AS payment_sum
      FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id),
z AS {zip_centroids},
j AS (SELECT o.*, i.n_items, i.freight_sum, p.payment_sum, sz.lat AS s_lat, sz.lng AS s_lng,
             c.customer_city, c.customer_state, cz.lat AS c_lat, cz.lng AS c_lng
      FROM o JOIN i ON o.order_id = i.order_id
      JOIN p ON o.order_id = p.order_id
      JOIN sellers AS s ON i.seller_id = s.seller_id
      JOIN z AS sz ON s.seller_zip_code_prefix = sz.zip_prefix
      LEFT JOIN customers AS c ON o.customer_id = c.customer_id
      JOIN z AS cz ON c.customer_zip_code_prefix = cz.zip_prefix)
SELECT order_id, customer_city, customer_state,
       customer_city || ' (' || customer_state || ')' AS city_state,
       {days:order_purchase_timestamp,order_delivered_customer_date} AS total_delivery_days,
       date_diff('second', order_purchase_timestamp, order_approved_at) / 86400.0 AS approval_lag_days,
       date_diff('second', order_approved_at, order_delivered_carrier_date) / 86400.0 AS processing_days,
       date_diff('second', order_estimated_delivery_date, order_delivered_customer_date) / 86400.0 AS delay_vs_estimate_days,
       greatest(date_diff('second', order_estimated_delivery_date, order_delivered_customer_date) / 86400.0, 0.0) AS delay_days,
       2 * 6371.0 * asin(sqrt(least(1.0,
           pow(sin(radians(c_lat - s_lat) / 2), 2)
           + cos(radians(s_lat)) * cos(radians(c_lat)) * pow(sin(radians(c_lng - s_lng) / 2), 2)))) AS distance_km,
       n_items, CAST(payment_sum + freight_sum AS DOUBLE) AS total_payment_value
FROM j
