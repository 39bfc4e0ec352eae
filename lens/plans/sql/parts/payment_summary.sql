(SELECT order_id, arg_min(payment_type, payment_sequential) AS payment_type,
        CAST(sum(payment_value) AS DECIMAL(22,2)) AS total_payment_value,
        max(payment_installments) AS num_installments, count(*) AS payment_count
 FROM (SELECT DISTINCT * FROM order_payments)
 WHERE payment_type IS DISTINCT FROM 'not_defined'
 GROUP BY order_id)
