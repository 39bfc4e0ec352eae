WITH s AS (
  SELECT count(*) AS n,
         count(product_name_lenght) AS c1, quantile_cont(product_name_lenght, 0.5) AS m1,
         count(product_description_lenght) AS c2, quantile_cont(product_description_lenght, 0.5) AS m2,
         count(product_photos_qty) AS c3, quantile_cont(product_photos_qty, 0.5) AS m3,
         count(product_weight_g) AS c4, quantile_cont(product_weight_g, 0.5) AS m4,
         count(product_length_cm) AS c5, quantile_cont(product_length_cm, 0.5) AS m5,
         count(product_height_cm) AS c6, quantile_cont(product_height_cm, 0.5) AS m6,
         count(product_width_cm) AS c7, quantile_cont(product_width_cm, 0.5) AS m7
  FROM (SELECT DISTINCT * FROM products)),
f AS (
  SELECT product_id, product_category_name,
         coalesce(CAST(product_name_lenght AS DOUBLE), CASE WHEN 100.0 * (n - c1) / n < 30 THEN m1 ELSE 0 END) AS product_name_length,
         coalesce(CAST(product_description_lenght AS DOUBLE), CASE WHEN 100.0 * (n - c2) / n < 30 THEN m2 ELSE 0 END) AS product_description_length,
         coalesce(CAST(product_photos_qty AS DOUBLE), CASE WHEN 100.0 * (n - c3) / n < 30 THEN m3 ELSE 0 END) AS product_photos_qty,
         coalesce(product_weight_g, CASE WHEN 100.0 * (n - c4) / n < 30 THEN m4 ELSE 0 END) AS product_weight_g,
         coalesce(product_length_cm, CASE WHEN 100.0 * (n - c5) / n < 30 THEN m5 ELSE 0 END) AS product_length_cm,
         coalesce(product_height_cm, CASE WHEN 100.0 * (n - c6) / n < 30 THEN m6 ELSE 0 END) AS product_height_cm,
         coalesce(product_width_cm, CASE WHEN 100.0 * (n - c7) / n < 30 THEN m7 ELSE 0 END) AS product_width_cm
  FROM (SELECT DISTINCT * FROM products), s)
SELECT * FROM f
WHERE NOT coalesce(product_weight_g <= 0 OR product_length_cm <= 0 OR product_height_cm <= 0
                   OR product_width_cm <= 0, false)
