WITH o AS (SELECT * FROM {orders} WHERE order_purchase_timestamp IS NOT NULL
             AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
             AND NOT (coalesce(order_status, '') = 'delivered' AND order_delivered_customer_date IS NULL)),
d AS (SELECT CAST(unnest(generate_series((SELECT min(CAST(order_purchase_timestamp AS DATE)) FROM o),
                                         (SELECT max(CAST(order_purchase_timestamp AS DATE)) FROM o), INTERVAL 1 DAY)) AS DATE) AS day),
s AS (SELECT day, coalesce(order_delivered_carrier_date < day + 1, false) AS shipped,
             coalesce(order_approved_at < day + 1, false) AS approved,
             coalesce(order_estimated_delivery_date < day + 1, false) AS due
      FROM d JOIN o ON order_purchase_timestamp < day + 1
                   AND NOT coalesce(order_delivered_customer_date < day + 1, false))
SELECT d.day, count(*) FILTER (WHERE NOT shipped AND NOT approved) AS awaiting_approval,
       count(*) FILTER (WHERE NOT shipped AND approved) AS at_seller,
       count(*) FILTER (WHERE shipped) AS in_transit, count(*) FILTER (WHERE due) AS overdue
FROM d LEFT JOIN s ON d.day = s.day GROUP BY d.day
