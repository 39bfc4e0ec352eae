WITH j AS (
  SELECT pay.order_id, c.customer_unique_id, c.customer_city, c.customer_state, o.order_status,
         pay.payment_type, it.category_list, pay.num_installments,
         {days:o.order_purchase_timestamp,o.order_approved_at} AS days_to_payment,
         it.order_value, pay.total_payment_value, it.avg_freight, it.avg_weight_g, it.item_count,
         it.distinct_categories
  FROM {payment_summary} AS pay
  LEFT JOIN {item_summary} AS it ON pay.order_id = it.order_id
  LEFT JOIN {orders} AS o ON pay.order_id = o.order_id
  LEFT JOIN customers AS c ON o.customer_id = c.customer_id)
SELECT order_id, customer_unique_id, customer_city, customer_state, order_status, payment_type,
       category_list,
       CAST(CASE WHEN num_installments = 0 THEN 1 ELSE num_installments END AS INTEGER) AS num_installments,
       days_to_payment, CAST(order_value AS DOUBLE) AS order_value,
       CAST(total_payment_value AS DOUBLE) AS total_payment_value, avg_freight, avg_weight_g,
       item_count, distinct_categories,
       CAST(avg_freight = 0 AS INTEGER) AS free_shipping,
       CAST(days_to_payment = 0 AS INTEGER) AS instant_payment,
       CAST(coalesce(payment_type = 'credit_card', false) AS INTEGER) AS pt_credit_card,
       CAST(coalesce(payment_type = 'debit_card', false) AS INTEGER) AS pt_debit_card,
       CAST(coalesce(payment_type = 'voucher', false) AS INTEGER) AS pt_voucher
FROM j
WHERE order_value IS NOT NULL AND avg_freight IS NOT NULL AND total_payment_value IS NOT NULL
  AND avg_weight_g IS NOT NULL AND distinct_categories IS NOT NULL AND item_count IS NOT NULL
  AND num_installments IS NOT NULL AND days_to_payment IS NOT NULL
