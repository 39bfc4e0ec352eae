SELECT payment_type, payment_installments AS installments, count(*) AS payments,
       count(DISTINCT order_id) AS orders,
       CAST(sum(payment_value) AS DECIMAL(22,2)) AS total_value,
       avg(CAST(payment_value AS DOUBLE)) AS avg_value
FROM (SELECT DISTINCT * FROM order_payments)
GROUP BY 1, 2
