(SELECT order_id, customer_id, order_status,
        {ts:order_purchase_timestamp} AS order_purchase_timestamp,
        {ts:order_approved_at} AS order_approved_at,
        {ts:order_delivered_carrier_date} AS order_delivered_carrier_date,
        {ts:order_delivered_customer_date} AS order_delivered_customer_date,
        {ts:order_estimated_delivery_date} AS order_estimated_delivery_date
 FROM (SELECT DISTINCT * FROM shop_orders))
