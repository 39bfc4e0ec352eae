WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_items),
bought AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (SELECT a.product_id AS p, b.product_id AS q, count(*) AS orders
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2),
owned AS (SELECT DISTINCT c.customer_unique_id, b.product_id FROM baskets b
          JOIN (SELECT DISTINCT order_id, customer_id FROM shop_orders) o ON o.order_id = b.order_id
          JOIN customers c ON c.customer_id = o.customer_id),
scored AS (SELECT o.customer_unique_id, q AS product_id, round(sum(CAST(orders AS DOUBLE) / n), 12) AS score
           FROM owned o JOIN pairs ON p = o.product_id JOIN bought b ON b.product_id = p GROUP BY 1, 2),
ranked AS (SELECT s.customer_unique_id, s.product_id, s.score,
                  row_number() OVER (PARTITION BY s.customer_unique_id ORDER BY s.score DESC, s.product_id) AS rank
           FROM scored s ANTI JOIN owned o ON o.customer_unique_id = s.customer_unique_id AND o.product_id = s.product_id)
SELECT customer_unique_id, CAST(rank AS INT) AS rank, product_id, score FROM ranked WHERE rank <= 10
