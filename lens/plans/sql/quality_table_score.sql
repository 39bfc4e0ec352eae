WITH s AS (
SELECT 'shop_orders' AS table_name, count(*) AS row_count, 8 AS column_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS duplicate_rows,
       CASE WHEN (100.0 * count(*) FILTER (WHERE order_id IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE order_id IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE order_id IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE customer_id IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE customer_id IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE customer_id IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE order_status IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE order_status IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE order_status IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE order_purchase_timestamp IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE order_purchase_timestamp IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE order_purchase_timestamp IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE order_approved_at IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE order_approved_at IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE order_approved_at IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE order_delivered_customer_date IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE order_delivered_customer_date IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE order_delivered_customer_date IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END AS penalty
FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, count(*) AS row_count, 7 AS column_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS duplicate_rows,
       CASE WHEN (100.0 * count(*) FILTER (WHERE order_id IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE order_id IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE order_id IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE order_item_id IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE order_item_id IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE order_item_id IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE product_id IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE product_id IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE product_id IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE seller_id IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE seller_id IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE seller_id IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE shipping_limit_date IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE shipping_limit_date IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE shipping_limit_date IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE price IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE price IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE price IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE freight_value IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE freight_value IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE freight_value IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END AS penalty
FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, count(*) AS row_count, 5 AS column_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS duplicate_rows,
       CASE WHEN (100.0 * count(*) FILTER (WHERE order_id IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE order_id IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE order_id IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE payment_sequential IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE payment_sequential IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE payment_sequential IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE payment_type IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE payment_type IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE payment_type IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE payment_installments IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE payment_installments IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE payment_installments IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE payment_value IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE payment_value IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE payment_value IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END AS penalty
FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, count(*) AS row_count, 7 AS column_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS duplicate_rows,
       CASE WHEN (100.0 * count(*) FILTER (WHERE review_id IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE review_id IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE review_id IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE order_id IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE order_id IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE order_id IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE review_score IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE review_score IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE review_score IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE review_comment_title IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE review_comment_title IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE review_comment_title IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE review_comment_message IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE review_comment_message IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE review_comment_message IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE review_creation_date IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE review_creation_date IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE review_creation_date IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE review_answer_timestamp IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE review_answer_timestamp IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE review_answer_timestamp IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END AS penalty
FROM order_reviews
UNION ALL
SELECT 'products' AS table_name, count(*) AS row_count, 9 AS column_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS duplicate_rows,
       CASE WHEN (100.0 * count(*) FILTER (WHERE product_id IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE product_id IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE product_id IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE product_category_name IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE product_category_name IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE product_category_name IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE product_name_lenght IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE product_name_lenght IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE product_name_lenght IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE product_description_lenght IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE product_description_lenght IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE product_description_lenght IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE product_photos_qty IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE product_photos_qty IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE product_photos_qty IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE product_weight_g IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE product_weight_g IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE product_weight_g IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE product_length_cm IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE product_length_cm IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE product_length_cm IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE product_height_cm IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE product_height_cm IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE product_height_cm IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE product_width_cm IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE product_width_cm IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE product_width_cm IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END AS penalty
FROM products
UNION ALL
SELECT 'category_names' AS table_name, count(*) AS row_count, 2 AS column_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_names)) AS duplicate_rows,
       CASE WHEN (100.0 * count(*) FILTER (WHERE product_category_name IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE product_category_name IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE product_category_name IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE product_category_name_english IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE product_category_name_english IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE product_category_name_english IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END AS penalty
FROM category_names
UNION ALL
SELECT 'sellers' AS table_name, count(*) AS row_count, 4 AS column_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS duplicate_rows,
       CASE WHEN (100.0 * count(*) FILTER (WHERE seller_id IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE seller_id IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE seller_id IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE seller_city IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE seller_city IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE seller_city IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE seller_state IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE seller_state IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE seller_state IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END AS penalty
FROM sellers
UNION ALL
SELECT 'customers' AS table_name, count(*) AS row_count, 5 AS column_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS duplicate_rows,
       CASE WHEN (100.0 * count(*) FILTER (WHERE customer_id IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE customer_id IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE customer_id IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE customer_unique_id IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE customer_unique_id IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE customer_unique_id IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE customer_city IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE customer_city IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE customer_city IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE customer_state IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE customer_state IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE customer_state IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END AS penalty
FROM customers
UNION ALL
SELECT 'geolocations' AS table_name, count(*) AS row_count, 5 AS column_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocations)) AS duplicate_rows,
       CASE WHEN (100.0 * count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE geolocation_lat IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE geolocation_lat IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE geolocation_lat IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE geolocation_lng IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE geolocation_lng IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE geolocation_lng IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE geolocation_city IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE geolocation_city IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE geolocation_city IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END
         + CASE WHEN (100.0 * count(*) FILTER (WHERE geolocation_state IS NULL) / count(*)) > 50 THEN 20 WHEN (100.0 * count(*) FILTER (WHERE geolocation_state IS NULL) / count(*)) > 20 THEN 10 WHEN (100.0 * count(*) FILTER (WHERE geolocation_state IS NULL) / count(*)) > 5 THEN 5 ELSE 0 END AS penalty
FROM geolocations)
SELECT table_name, row_count, column_count, duplicate_rows,
       CAST(greatest(0, 100 - penalty - CASE WHEN duplicate_rows > 0 THEN 15 ELSE 0 END) AS INTEGER) AS quality_score,
       CASE WHEN greatest(0, 100 - penalty - CASE WHEN duplicate_rows > 0 THEN 15 ELSE 0 END) >= 90 THEN 'Excellent Quality'
            WHEN greatest(0, 100 - penalty - CASE WHEN duplicate_rows > 0 THEN 15 ELSE 0 END) >= 70 THEN 'Good Quality'
            ELSE 'Needs Attention' END AS quality_tier
FROM s
