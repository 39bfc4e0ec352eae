WITH p AS (SELECT * FROM {orders}),
f AS (
SELECT order_id, customer_id, order_status,
       coalesce(order_purchase_timestamp, (SELECT v FROM (SELECT order_purchase_timestamp AS v, count(*) AS c FROM p WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1) ORDER BY c DESC, v LIMIT 1)) AS order_purchase_timestamp,
       coalesce(order_approved_at, (SELECT v FROM (SELECT order_approved_at AS v, count(*) AS c FROM p WHERE order_approved_at IS NOT NULL GROUP BY 1) ORDER BY c DESC, v LIMIT 1)) AS order_approved_at,
       coalesce(order_delivered_carrier_date, (SELECT v FROM (SELECT order_delivered_carrier_date AS v, count(*) AS c FROM p WHERE order_delivered_carrier_date IS NOT NULL GROUP BY 1) ORDER BY c DESC, v LIMIT 1)) AS order_delivered_carrier_date,
       coalesce(order_delivered_customer_date, (SELECT v FROM (SELECT order_delivered_customer_date AS v, count(*) AS c FROM p WHERE order_delivered_customer_date IS NOT NULL GROUP BY 1) ORDER BY c DESC, v LIMIT 1)) AS order_delivered_customer_date,
       coalesce(order_estimated_delivery_date, (SELECT v FROM (SELECT order_estimated_delivery_date AS v, count(*) AS c FROM p WHERE order_estimated_delivery_date IS NOT NULL GROUP BY 1) ORDER BY c DESC, v LIMIT 1)) AS order_estimated_delivery_date
FROM p)
SELECT * FROM f
WHERE NOT coalesce(order_purchase_timestamp > order_delivered_customer_date
                   OR order_purchase_timestamp > order_estimated_delivery_date, false)
