WITH lines AS (SELECT order_id, sum(price + freight_value) AS spend FROM {items} GROUP BY 1),
p AS (SELECT c.customer_unique_id, max(o.order_purchase_timestamp) AS last_purchase, count(*) AS orders,
             CAST(coalesce(sum(l.spend), 0) AS DECIMAL(23,2)) AS spend
      FROM {orders} o JOIN customers c ON o.customer_id = c.customer_id LEFT JOIN lines l ON o.order_id = l.order_id
      WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INT) AS spend_score
FROM p
