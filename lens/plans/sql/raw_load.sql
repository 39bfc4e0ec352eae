SELECT 'shop_orders' AS table_name, count(*) AS row_count, 8 AS column_count,
       sum({bad:order_purchase_timestamp} + {bad:order_approved_at} + {bad:order_delivered_carrier_date}
           + {bad:order_delivered_customer_date} + {bad:order_estimated_delivery_date}) AS bad_dates
FROM shop_orders
UNION ALL SELECT 'order_items', count(*), 7, sum({bad:shipping_limit_date}) FROM order_items
UNION ALL SELECT 'order_payments', count(*), 5, 0 FROM order_payments
UNION ALL SELECT 'order_reviews', count(*), 7,
       sum({bad:review_creation_date} + {bad:review_answer_timestamp}) FROM order_reviews
UNION ALL SELECT 'products', count(*), 9, 0 FROM products
UNION ALL SELECT 'category_names', count(*), 2, 0 FROM category_names
UNION ALL SELECT 'sellers', count(*), 4, 0 FROM sellers
UNION ALL SELECT 'customers', count(*), 5, 0 FROM customers
UNION ALL SELECT 'geolocations', count(*), 5, 0 FROM geolocations
UNION ALL SELECT 'chat_messages', count(*), 5, 0 FROM chat_messages
