WITH i AS (SELECT order_id, count(*) AS n, sum(price + freight_value) AS v FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
p AS (SELECT order_id, count(*) AS n, sum(payment_value) AS v FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1)
SELECT order_id, coalesce(i.n, 0) AS item_count, coalesce(p.n, 0) AS payment_count,
       CAST(coalesce(i.v, 0) AS DECIMAL(23,2)) AS charged, CAST(coalesce(p.v, 0) AS DECIMAL(22,2)) AS paid,
       CAST(coalesce(p.v, 0) - coalesce(i.v, 0) AS DECIMAL(24,2)) AS difference
FROM i FULL JOIN p USING (order_id)
WHERE coalesce(i.v, 0) <> coalesce(p.v, 0)
