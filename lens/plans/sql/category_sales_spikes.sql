WITH l AS (SELECT product_category_name_english AS category, CAST(order_purchase_timestamp AS DATE) AS day, revenue
           FROM {order_lines} WHERE product_category_name_english IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM l), (SELECT max(day) FROM l), INTERVAL 1 DAY)) AS DATE) AS day),
r AS (SELECT category, day, CAST(coalesce(sum(revenue), 0) AS DECIMAL(23,2)) AS revenue
      FROM (SELECT DISTINCT category FROM l) c CROSS JOIN d LEFT JOIN l USING (category, day) GROUP BY 1, 2),
w AS (SELECT a.category, a.day, a.revenue, count(b.day) AS n, avg(CAST(b.revenue AS DOUBLE)) AS mean,
             stddev_samp(CAST(b.revenue AS DOUBLE)) AS dev, max(b.revenue) > min(b.revenue) AS varies
      FROM r a LEFT JOIN r b ON a.category = b.category AND b.day BETWEEN a.day - 28 AND a.day - 1 GROUP BY 1, 2, 3)
SELECT category, day, revenue, CASE WHEN n = 28 THEN mean END AS expected,
       CASE WHEN n = 28 THEN CASE WHEN varies THEN dev ELSE 0 END END AS spread,
       CASE WHEN n = 28 AND varies THEN (revenue - mean) / dev END AS score,
       coalesce(CASE WHEN n = 28 AND varies THEN (revenue - mean) / dev END > 3, false) AS is_spike
FROM w
