(SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
        i.price + i.freight_value AS revenue, o.customer_id, o.order_status,
        o.order_purchase_timestamp, o.order_delivered_customer_date,
        o.order_estimated_delivery_date, s.seller_state, p.product_category_name,
        c.product_category_name_english, p.product_weight_g,
        p.product_length_cm * p.product_height_cm * p.product_width_cm AS product_volume_cm3,
        {days:o.order_purchase_timestamp,o.order_delivered_customer_date} AS delivery_days,
        {days:o.order_estimated_delivery_date,o.order_delivered_customer_date} AS delay_days
 FROM {items} AS i
 LEFT JOIN {orders} AS o ON i.order_id = o.order_id
 LEFT JOIN sellers AS s ON i.seller_id = s.seller_id
 LEFT JOIN products AS p ON i.product_id = p.product_id
 LEFT JOIN category_names AS c ON p.product_category_name = c.product_category_name)
