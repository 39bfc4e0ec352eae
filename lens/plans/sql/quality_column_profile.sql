-- One row per column of the nine raw tables, in stored order.
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, 1 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE order_id IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE order_id IS NULL) / count(*) AS missing_pct,
       count(DISTINCT order_id) AS distinct_count, count(DISTINCT order_id) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, 2 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE customer_id IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE customer_id IS NULL) / count(*) AS missing_pct,
       count(DISTINCT customer_id) AS distinct_count, count(DISTINCT customer_id) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, 3 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE order_status IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE order_status IS NULL) / count(*) AS missing_pct,
       count(DISTINCT order_status) AS distinct_count, count(DISTINCT order_status) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, 4 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE order_purchase_timestamp IS NULL) / count(*) AS missing_pct,
       count(DISTINCT order_purchase_timestamp) AS distinct_count, count(DISTINCT order_purchase_timestamp) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_approved_at' AS column_name, 5 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE order_approved_at IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE order_approved_at IS NULL) / count(*) AS missing_pct,
       count(DISTINCT order_approved_at) AS distinct_count, count(DISTINCT order_approved_at) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, 6 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) / count(*) AS missing_pct,
       count(DISTINCT order_delivered_carrier_date) AS distinct_count, count(DISTINCT order_delivered_carrier_date) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_customer_date' AS column_name, 7 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE order_delivered_customer_date IS NULL) / count(*) AS missing_pct,
       count(DISTINCT order_delivered_customer_date) AS distinct_count, count(DISTINCT order_delivered_customer_date) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, 8 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) / count(*) AS missing_pct,
       count(DISTINCT order_estimated_delivery_date) AS distinct_count, count(DISTINCT order_estimated_delivery_date) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, 1 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE order_id IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE order_id IS NULL) / count(*) AS missing_pct,
       count(DISTINCT order_id) AS distinct_count, count(DISTINCT order_id) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, 2 AS position, 'int' AS data_type,
       count(*) FILTER (WHERE order_item_id IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE order_item_id IS NULL) / count(*) AS missing_pct,
       count(DISTINCT order_item_id) AS distinct_count, false AS high_cardinality,
       coalesce(stddev_samp(CAST(order_item_id AS DOUBLE)) > 3 * avg(CAST(order_item_id AS DOUBLE)), false) AS high_variance
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, 3 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE product_id IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE product_id IS NULL) / count(*) AS missing_pct,
       count(DISTINCT product_id) AS distinct_count, count(DISTINCT product_id) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, 4 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE seller_id IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE seller_id IS NULL) / count(*) AS missing_pct,
       count(DISTINCT seller_id) AS distinct_count, count(DISTINCT seller_id) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, 5 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE shipping_limit_date IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE shipping_limit_date IS NULL) / count(*) AS missing_pct,
       count(DISTINCT shipping_limit_date) AS distinct_count, count(DISTINCT shipping_limit_date) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, 6 AS position, 'decimal(12,2)' AS data_type,
       count(*) FILTER (WHERE price IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE price IS NULL) / count(*) AS missing_pct,
       count(DISTINCT price) AS distinct_count, false AS high_cardinality,
       coalesce(stddev_samp(CAST(price AS DOUBLE)) > 3 * avg(CAST(price AS DOUBLE)), false) AS high_variance
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, 7 AS position, 'decimal(12,2)' AS data_type,
       count(*) FILTER (WHERE freight_value IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE freight_value IS NULL) / count(*) AS missing_pct,
       count(DISTINCT freight_value) AS distinct_count, false AS high_cardinality,
       coalesce(stddev_samp(CAST(freight_value AS DOUBLE)) > 3 * avg(CAST(freight_value AS DOUBLE)), false) AS high_variance
FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, 1 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE order_id IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE order_id IS NULL) / count(*) AS missing_pct,
       count(DISTINCT order_id) AS distinct_count, count(DISTINCT order_id) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, 2 AS position, 'int' AS data_type,
       count(*) FILTER (WHERE payment_sequential IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE payment_sequential IS NULL) / count(*) AS missing_pct,
       count(DISTINCT payment_sequential) AS distinct_count, false AS high_cardinality,
       coalesce(stddev_samp(CAST(payment_sequential AS DOUBLE)) > 3 * avg(CAST(payment_sequential AS DOUBLE)), false) AS high_variance
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, 3 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE payment_type IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE payment_type IS NULL) / count(*) AS missing_pct,
       count(DISTINCT payment_type) AS distinct_count, count(DISTINCT payment_type) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, 4 AS position, 'int' AS data_type,
       count(*) FILTER (WHERE payment_installments IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE payment_installments IS NULL) / count(*) AS missing_pct,
       count(DISTINCT payment_installments) AS distinct_count, false AS high_cardinality,
       coalesce(stddev_samp(CAST(payment_installments AS DOUBLE)) > 3 * avg(CAST(payment_installments AS DOUBLE)), false) AS high_variance
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, 5 AS position, 'decimal(12,2)' AS data_type,
       count(*) FILTER (WHERE payment_value IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE payment_value IS NULL) / count(*) AS missing_pct,
       count(DISTINCT payment_value) AS distinct_count, false AS high_cardinality,
       coalesce(stddev_samp(CAST(payment_value AS DOUBLE)) > 3 * avg(CAST(payment_value AS DOUBLE)), false) AS high_variance
FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, 1 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE review_id IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE review_id IS NULL) / count(*) AS missing_pct,
       count(DISTINCT review_id) AS distinct_count, count(DISTINCT review_id) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, 2 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE order_id IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE order_id IS NULL) / count(*) AS missing_pct,
       count(DISTINCT order_id) AS distinct_count, count(DISTINCT order_id) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, 3 AS position, 'int' AS data_type,
       count(*) FILTER (WHERE review_score IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE review_score IS NULL) / count(*) AS missing_pct,
       count(DISTINCT review_score) AS distinct_count, false AS high_cardinality,
       coalesce(stddev_samp(CAST(review_score AS DOUBLE)) > 3 * avg(CAST(review_score AS DOUBLE)), false) AS high_variance
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, 4 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE review_comment_title IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE review_comment_title IS NULL) / count(*) AS missing_pct,
       count(DISTINCT review_comment_title) AS distinct_count, count(DISTINCT review_comment_title) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, 5 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE review_comment_message IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE review_comment_message IS NULL) / count(*) AS missing_pct,
       count(DISTINCT review_comment_message) AS distinct_count, count(DISTINCT review_comment_message) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, 6 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE review_creation_date IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE review_creation_date IS NULL) / count(*) AS missing_pct,
       count(DISTINCT review_creation_date) AS distinct_count, count(DISTINCT review_creation_date) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, 7 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE review_answer_timestamp IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE review_answer_timestamp IS NULL) / count(*) AS missing_pct,
       count(DISTINCT review_answer_timestamp) AS distinct_count, count(DISTINCT review_answer_timestamp) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM order_reviews
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, 1 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE product_id IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE product_id IS NULL) / count(*) AS missing_pct,
       count(DISTINCT product_id) AS distinct_count, count(DISTINCT product_id) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, 2 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE product_category_name IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE product_category_name IS NULL) / count(*) AS missing_pct,
       count(DISTINCT product_category_name) AS distinct_count, count(DISTINCT product_category_name) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, 3 AS position, 'int' AS data_type,
       count(*) FILTER (WHERE product_name_lenght IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE product_name_lenght IS NULL) / count(*) AS missing_pct,
       count(DISTINCT product_name_lenght) AS distinct_count, false AS high_cardinality,
       coalesce(stddev_samp(CAST(product_name_lenght AS DOUBLE)) > 3 * avg(CAST(product_name_lenght AS DOUBLE)), false) AS high_variance
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, 4 AS position, 'int' AS data_type,
       count(*) FILTER (WHERE product_description_lenght IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE product_description_lenght IS NULL) / count(*) AS missing_pct,
       count(DISTINCT product_description_lenght) AS distinct_count, false AS high_cardinality,
       coalesce(stddev_samp(CAST(product_description_lenght AS DOUBLE)) > 3 * avg(CAST(product_description_lenght AS DOUBLE)), false) AS high_variance
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, 5 AS position, 'int' AS data_type,
       count(*) FILTER (WHERE product_photos_qty IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE product_photos_qty IS NULL) / count(*) AS missing_pct,
       count(DISTINCT product_photos_qty) AS distinct_count, false AS high_cardinality,
       coalesce(stddev_samp(CAST(product_photos_qty AS DOUBLE)) > 3 * avg(CAST(product_photos_qty AS DOUBLE)), false) AS high_variance
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, 6 AS position, 'double' AS data_type,
       count(*) FILTER (WHERE product_weight_g IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE product_weight_g IS NULL) / count(*) AS missing_pct,
       count(DISTINCT product_weight_g) AS distinct_count, false AS high_cardinality,
       coalesce(stddev_samp(CAST(product_weight_g AS DOUBLE)) > 3 * avg(CAST(product_weight_g AS DOUBLE)), false) AS high_variance
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, 7 AS position, 'double' AS data_type,
       count(*) FILTER (WHERE product_length_cm IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE product_length_cm IS NULL) / count(*) AS missing_pct,
       count(DISTINCT product_length_cm) AS distinct_count, false AS high_cardinality,
       coalesce(stddev_samp(CAST(product_length_cm AS DOUBLE)) > 3 * avg(CAST(product_length_cm AS DOUBLE)), false) AS high_variance
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, 8 AS position, 'double' AS data_type,
       count(*) FILTER (WHERE product_height_cm IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE product_height_cm IS NULL) / count(*) AS missing_pct,
       count(DISTINCT product_height_cm) AS distinct_count, false AS high_cardinality,
       coalesce(stddev_samp(CAST(product_height_cm AS DOUBLE)) > 3 * avg(CAST(product_height_cm AS DOUBLE)), false) AS high_variance
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, 9 AS position, 'double' AS data_type,
       count(*) FILTER (WHERE product_width_cm IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE product_width_cm IS NULL) / count(*) AS missing_pct,
       count(DISTINCT product_width_cm) AS distinct_count, false AS high_cardinality,
       coalesce(stddev_samp(CAST(product_width_cm AS DOUBLE)) > 3 * avg(CAST(product_width_cm AS DOUBLE)), false) AS high_variance
FROM products
UNION ALL
SELECT 'category_names' AS table_name, 'product_category_name' AS column_name, 1 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE product_category_name IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE product_category_name IS NULL) / count(*) AS missing_pct,
       count(DISTINCT product_category_name) AS distinct_count, count(DISTINCT product_category_name) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM category_names
UNION ALL
SELECT 'category_names' AS table_name, 'product_category_name_english' AS column_name, 2 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE product_category_name_english IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE product_category_name_english IS NULL) / count(*) AS missing_pct,
       count(DISTINCT product_category_name_english) AS distinct_count, count(DISTINCT product_category_name_english) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM category_names
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, 1 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE seller_id IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE seller_id IS NULL) / count(*) AS missing_pct,
       count(DISTINCT seller_id) AS distinct_count, count(DISTINCT seller_id) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, 2 AS position, 'int' AS data_type,
       count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) / count(*) AS missing_pct,
       count(DISTINCT seller_zip_code_prefix) AS distinct_count, false AS high_cardinality,
       coalesce(stddev_samp(CAST(seller_zip_code_prefix AS DOUBLE)) > 3 * avg(CAST(seller_zip_code_prefix AS DOUBLE)), false) AS high_variance
FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, 3 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE seller_city IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE seller_city IS NULL) / count(*) AS missing_pct,
       count(DISTINCT seller_city) AS distinct_count, count(DISTINCT seller_city) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, 4 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE seller_state IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE seller_state IS NULL) / count(*) AS missing_pct,
       count(DISTINCT seller_state) AS distinct_count, count(DISTINCT seller_state) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM sellers
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, 1 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE customer_id IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE customer_id IS NULL) / count(*) AS missing_pct,
       count(DISTINCT customer_id) AS distinct_count, count(DISTINCT customer_id) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, 2 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE customer_unique_id IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE customer_unique_id IS NULL) / count(*) AS missing_pct,
       count(DISTINCT customer_unique_id) AS distinct_count, count(DISTINCT customer_unique_id) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, 3 AS position, 'int' AS data_type,
       count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) / count(*) AS missing_pct,
       count(DISTINCT customer_zip_code_prefix) AS distinct_count, false AS high_cardinality,
       coalesce(stddev_samp(CAST(customer_zip_code_prefix AS DOUBLE)) > 3 * avg(CAST(customer_zip_code_prefix AS DOUBLE)), false) AS high_variance
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, 4 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE customer_city IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE customer_city IS NULL) / count(*) AS missing_pct,
       count(DISTINCT customer_city) AS distinct_count, count(DISTINCT customer_city) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, 5 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE customer_state IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE customer_state IS NULL) / count(*) AS missing_pct,
       count(DISTINCT customer_state) AS distinct_count, count(DISTINCT customer_state) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM customers
UNION ALL
SELECT 'geolocations' AS table_name, 'geolocation_zip_code_prefix' AS column_name, 1 AS position, 'int' AS data_type,
       count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) / count(*) AS missing_pct,
       count(DISTINCT geolocation_zip_code_prefix) AS distinct_count, false AS high_cardinality,
       coalesce(stddev_samp(CAST(geolocation_zip_code_prefix AS DOUBLE)) > 3 * avg(CAST(geolocation_zip_code_prefix AS DOUBLE)), false) AS high_variance
FROM geolocations
UNION ALL
SELECT 'geolocations' AS table_name, 'geolocation_lat' AS column_name, 2 AS position, 'double' AS data_type,
       count(*) FILTER (WHERE geolocation_lat IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE geolocation_lat IS NULL) / count(*) AS missing_pct,
       count(DISTINCT geolocation_lat) AS distinct_count, false AS high_cardinality,
       coalesce(stddev_samp(CAST(geolocation_lat AS DOUBLE)) > 3 * avg(CAST(geolocation_lat AS DOUBLE)), false) AS high_variance
FROM geolocations
UNION ALL
SELECT 'geolocations' AS table_name, 'geolocation_lng' AS column_name, 3 AS position, 'double' AS data_type,
       count(*) FILTER (WHERE geolocation_lng IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE geolocation_lng IS NULL) / count(*) AS missing_pct,
       count(DISTINCT geolocation_lng) AS distinct_count, false AS high_cardinality,
       coalesce(stddev_samp(CAST(geolocation_lng AS DOUBLE)) > 3 * avg(CAST(geolocation_lng AS DOUBLE)), false) AS high_variance
FROM geolocations
UNION ALL
SELECT 'geolocations' AS table_name, 'geolocation_city' AS column_name, 4 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE geolocation_city IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE geolocation_city IS NULL) / count(*) AS missing_pct,
       count(DISTINCT geolocation_city) AS distinct_count, count(DISTINCT geolocation_city) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM geolocations
UNION ALL
SELECT 'geolocations' AS table_name, 'geolocation_state' AS column_name, 5 AS position, 'string' AS data_type,
       count(*) FILTER (WHERE geolocation_state IS NULL) AS missing_count,
       100.0 * count(*) FILTER (WHERE geolocation_state IS NULL) / count(*) AS missing_pct,
       count(DISTINCT geolocation_state) AS distinct_count, count(DISTINCT geolocation_state) / count(*) > 0.9 AS high_cardinality,
       false AS high_variance
FROM geolocations
