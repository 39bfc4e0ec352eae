WITH o AS (SELECT DISTINCT * FROM shop_orders), i AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT * FROM order_payments), r AS (SELECT DISTINCT * FROM order_reviews),
g AS (SELECT DISTINCT * FROM geolocations), q AS (SELECT DISTINCT * FROM products),
oc AS (SELECT customer_id NOT IN (SELECT customer_id FROM customers) AS no_customer,
   {bad:order_purchase_timestamp} + {bad:order_approved_at} + {bad:order_delivered_carrier_date}
   + {bad:order_delivered_customer_date} + {bad:order_estimated_delivery_date} > 0 AS bad_date,
   coalesce({ts:order_purchase_timestamp} > {ts:order_delivered_customer_date}, false)
   OR coalesce({ts:order_purchase_timestamp} > {ts:order_estimated_delivery_date}, false) AS bad_sequence FROM o),
ic AS (SELECT order_id NOT IN (SELECT order_id FROM shop_orders) AS no_order, product_id NOT IN (SELECT product_id FROM products) AS no_product,
   seller_id NOT IN (SELECT seller_id FROM sellers) AS no_seller, {bad:shipping_limit_date} > 0 AS bad_date FROM i),
pc AS (SELECT order_id NOT IN (SELECT order_id FROM shop_orders) AS no_order FROM p),
rc AS (SELECT order_id NOT IN (SELECT order_id FROM shop_orders) AS no_order,
   {bad:review_creation_date} + {bad:review_answer_timestamp} > 0 AS bad_date FROM r),
qc AS (SELECT coalesce(product_weight_g <= 0, false) OR coalesce(product_length_cm <= 0, false)
   OR coalesce(product_height_cm <= 0, false) OR coalesce(product_width_cm <= 0, false) AS bad_size FROM q),
gc AS (SELECT geolocation_lat NOT BETWEEN -33.75 AND 5.27 OR geolocation_lng NOT BETWEEN -73.98 AND -34.79 AS outside FROM g)
SELECT 'shop_orders' AS table_name, unnest(['no_customer', 'bad_date', 'bad_sequence', 'any']) AS check_name, count(*) AS rows_checked,
   unnest([count_if(no_customer), count_if(bad_date), count_if(bad_sequence), count_if(no_customer OR bad_date OR bad_sequence)]) AS bad_rows FROM oc
UNION ALL SELECT 'order_items', unnest(['no_order', 'no_product', 'no_seller', 'bad_date', 'any']), count(*),
   unnest([count_if(no_order), count_if(no_product), count_if(no_seller), count_if(bad_date), count_if(no_order OR no_product OR no_seller OR bad_date)]) FROM ic
UNION ALL SELECT 'order_payments', unnest(['no_order', 'any']), count(*), unnest([count_if(no_order), count_if(no_order)]) FROM pc
UNION ALL SELECT 'order_reviews', unnest(['no_order', 'bad_date', 'any']), count(*),
   unnest([count_if(no_order), count_if(bad_date), count_if(no_order OR bad_date)]) FROM rc
UNION ALL SELECT 'products', unnest(['bad_size', 'any']), count(*), unnest([count_if(bad_size), count_if(bad_size)]) FROM qc
UNION ALL SELECT 'geolocations', unnest(['outside', 'any']), count(*), unnest([count_if(outside), count_if(outside)]) FROM gc
