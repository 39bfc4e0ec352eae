WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_items),
bought AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders, x.n AS orders_a, y.n AS orders_b,
       CAST(orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN bought x ON x.product_id = product_a JOIN bought y ON y.product_id = product_b
