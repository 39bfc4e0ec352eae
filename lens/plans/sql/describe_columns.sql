SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, count(CAST(order_item_id AS DOUBLE)) AS n, avg(CAST(order_item_id AS DOUBLE)) AS mean,
       stddev_samp(CAST(order_item_id AS DOUBLE)) AS std, min(CAST(order_item_id AS DOUBLE)) AS min, quantile_cont(CAST(order_item_id AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(order_item_id AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(order_item_id AS DOUBLE), 0.75) AS p75, max(CAST(order_item_id AS DOUBLE)) AS max
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, count(CAST(price AS DOUBLE)) AS n, avg(CAST(price AS DOUBLE)) AS mean,
       stddev_samp(CAST(price AS DOUBLE)) AS std, min(CAST(price AS DOUBLE)) AS min, quantile_cont(CAST(price AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(price AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(price AS DOUBLE), 0.75) AS p75, max(CAST(price AS DOUBLE)) AS max
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, count(CAST(freight_value AS DOUBLE)) AS n, avg(CAST(freight_value AS DOUBLE)) AS mean,
       stddev_samp(CAST(freight_value AS DOUBLE)) AS std, min(CAST(freight_value AS DOUBLE)) AS min, quantile_cont(CAST(freight_value AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(freight_value AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(freight_value AS DOUBLE), 0.75) AS p75, max(CAST(freight_value AS DOUBLE)) AS max
FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, count(CAST(payment_sequential AS DOUBLE)) AS n, avg(CAST(payment_sequential AS DOUBLE)) AS mean,
       stddev_samp(CAST(payment_sequential AS DOUBLE)) AS std, min(CAST(payment_sequential AS DOUBLE)) AS min, quantile_cont(CAST(payment_sequential AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(payment_sequential AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(payment_sequential AS DOUBLE), 0.75) AS p75, max(CAST(payment_sequential AS DOUBLE)) AS max
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, count(CAST(payment_installments AS DOUBLE)) AS n, avg(CAST(payment_installments AS DOUBLE)) AS mean,
       stddev_samp(CAST(payment_installments AS DOUBLE)) AS std, min(CAST(payment_installments AS DOUBLE)) AS min, quantile_cont(CAST(payment_installments AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(payment_installments AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(payment_installments AS DOUBLE), 0.75) AS p75, max(CAST(payment_installments AS DOUBLE)) AS max
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, count(CAST(payment_value AS DOUBLE)) AS n, avg(CAST(payment_value AS DOUBLE)) AS mean,
       stddev_samp(CAST(payment_value AS DOUBLE)) AS std, min(CAST(payment_value AS DOUBLE)) AS min, quantile_cont(CAST(payment_value AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(payment_value AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(payment_value AS DOUBLE), 0.75) AS p75, max(CAST(payment_value AS DOUBLE)) AS max
FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, count(CAST(review_score AS DOUBLE)) AS n, avg(CAST(review_score AS DOUBLE)) AS mean,
       stddev_samp(CAST(review_score AS DOUBLE)) AS std, min(CAST(review_score AS DOUBLE)) AS min, quantile_cont(CAST(review_score AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(review_score AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(review_score AS DOUBLE), 0.75) AS p75, max(CAST(review_score AS DOUBLE)) AS max
FROM order_reviews
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, count(CAST(product_name_lenght AS DOUBLE)) AS n, avg(CAST(product_name_lenght AS DOUBLE)) AS mean,
       stddev_samp(CAST(product_name_lenght AS DOUBLE)) AS std, min(CAST(product_name_lenght AS DOUBLE)) AS min, quantile_cont(CAST(product_name_lenght AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(product_name_lenght AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(product_name_lenght AS DOUBLE), 0.75) AS p75, max(CAST(product_name_lenght AS DOUBLE)) AS max
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, count(CAST(product_description_lenght AS DOUBLE)) AS n, avg(CAST(product_description_lenght AS DOUBLE)) AS mean,
       stddev_samp(CAST(product_description_lenght AS DOUBLE)) AS std, min(CAST(product_description_lenght AS DOUBLE)) AS min, quantile_cont(CAST(product_description_lenght AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(product_description_lenght AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(product_description_lenght AS DOUBLE), 0.75) AS p75, max(CAST(product_description_lenght AS DOUBLE)) AS max
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, count(CAST(product_photos_qty AS DOUBLE)) AS n, avg(CAST(product_photos_qty AS DOUBLE)) AS mean,
       stddev_samp(CAST(product_photos_qty AS DOUBLE)) AS std, min(CAST(product_photos_qty AS DOUBLE)) AS min, quantile_cont(CAST(product_photos_qty AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(product_photos_qty AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(product_photos_qty AS DOUBLE), 0.75) AS p75, max(CAST(product_photos_qty AS DOUBLE)) AS max
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, count(CAST(product_weight_g AS DOUBLE)) AS n, avg(CAST(product_weight_g AS DOUBLE)) AS mean,
       stddev_samp(CAST(product_weight_g AS DOUBLE)) AS std, min(CAST(product_weight_g AS DOUBLE)) AS min, quantile_cont(CAST(product_weight_g AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(product_weight_g AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(product_weight_g AS DOUBLE), 0.75) AS p75, max(CAST(product_weight_g AS DOUBLE)) AS max
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, count(CAST(product_length_cm AS DOUBLE)) AS n, avg(CAST(product_length_cm AS DOUBLE)) AS mean,
       stddev_samp(CAST(product_length_cm AS DOUBLE)) AS std, min(CAST(product_length_cm AS DOUBLE)) AS min, quantile_cont(CAST(product_length_cm AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(product_length_cm AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(product_length_cm AS DOUBLE), 0.75) AS p75, max(CAST(product_length_cm AS DOUBLE)) AS max
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, count(CAST(product_height_cm AS DOUBLE)) AS n, avg(CAST(product_height_cm AS DOUBLE)) AS mean,
       stddev_samp(CAST(product_height_cm AS DOUBLE)) AS std, min(CAST(product_height_cm AS DOUBLE)) AS min, quantile_cont(CAST(product_height_cm AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(product_height_cm AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(product_height_cm AS DOUBLE), 0.75) AS p75, max(CAST(product_height_cm AS DOUBLE)) AS max
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, count(CAST(product_width_cm AS DOUBLE)) AS n, avg(CAST(product_width_cm AS DOUBLE)) AS mean,
       stddev_samp(CAST(product_width_cm AS DOUBLE)) AS std, min(CAST(product_width_cm AS DOUBLE)) AS min, quantile_cont(CAST(product_width_cm AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(product_width_cm AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(product_width_cm AS DOUBLE), 0.75) AS p75, max(CAST(product_width_cm AS DOUBLE)) AS max
FROM products
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, count(CAST(seller_zip_code_prefix AS DOUBLE)) AS n, avg(CAST(seller_zip_code_prefix AS DOUBLE)) AS mean,
       stddev_samp(CAST(seller_zip_code_prefix AS DOUBLE)) AS std, min(CAST(seller_zip_code_prefix AS DOUBLE)) AS min, quantile_cont(CAST(seller_zip_code_prefix AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(seller_zip_code_prefix AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(seller_zip_code_prefix AS DOUBLE), 0.75) AS p75, max(CAST(seller_zip_code_prefix AS DOUBLE)) AS max
FROM sellers
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, count(CAST(customer_zip_code_prefix AS DOUBLE)) AS n, avg(CAST(customer_zip_code_prefix AS DOUBLE)) AS mean,
       stddev_samp(CAST(customer_zip_code_prefix AS DOUBLE)) AS std, min(CAST(customer_zip_code_prefix AS DOUBLE)) AS min, quantile_cont(CAST(customer_zip_code_prefix AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(customer_zip_code_prefix AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(customer_zip_code_prefix AS DOUBLE), 0.75) AS p75, max(CAST(customer_zip_code_prefix AS DOUBLE)) AS max
FROM customers
UNION ALL
SELECT 'geolocations' AS table_name, 'geolocation_zip_code_prefix' AS column_name, count(CAST(geolocation_zip_code_prefix AS DOUBLE)) AS n, avg(CAST(geolocation_zip_code_prefix AS DOUBLE)) AS mean,
       stddev_samp(CAST(geolocation_zip_code_prefix AS DOUBLE)) AS std, min(CAST(geolocation_zip_code_prefix AS DOUBLE)) AS min, quantile_cont(CAST(geolocation_zip_code_prefix AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(geolocation_zip_code_prefix AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(geolocation_zip_code_prefix AS DOUBLE), 0.75) AS p75, max(CAST(geolocation_zip_code_prefix AS DOUBLE)) AS max
FROM geolocations
UNION ALL
SELECT 'geolocations' AS table_name, 'geolocation_lat' AS column_name, count(CAST(geolocation_lat AS DOUBLE)) AS n, avg(CAST(geolocation_lat AS DOUBLE)) AS mean,
       stddev_samp(CAST(geolocation_lat AS DOUBLE)) AS std, min(CAST(geolocation_lat AS DOUBLE)) AS min, quantile_cont(CAST(geolocation_lat AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(geolocation_lat AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(geolocation_lat AS DOUBLE), 0.75) AS p75, max(CAST(geolocation_lat AS DOUBLE)) AS max
FROM geolocations
UNION ALL
SELECT 'geolocations' AS table_name, 'geolocation_lng' AS column_name, count(CAST(geolocation_lng AS DOUBLE)) AS n, avg(CAST(geolocation_lng AS DOUBLE)) AS mean,
       stddev_samp(CAST(geolocation_lng AS DOUBLE)) AS std, min(CAST(geolocation_lng AS DOUBLE)) AS min, quantile_cont(CAST(geolocation_lng AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(geolocation_lng AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(geolocation_lng AS DOUBLE), 0.75) AS p75, max(CAST(geolocation_lng AS DOUBLE)) AS max
FROM geolocations
