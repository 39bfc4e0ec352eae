WITH o AS (SELECT c.customer_unique_id AS person, o.order_id, date_trunc('month', {ts:o.order_purchase_timestamp}) AS m
           FROM (SELECT DISTINCT * FROM shop_orders) o JOIN customers c USING (customer_id)),
f AS (SELECT person, min(m) AS first_m FROM o WHERE m IS NOT NULL GROUP BY 1),
s AS (SELECT first_m, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT strftime(first_m, '%Y-%m') AS cohort_month, CAST(date_diff('month', first_m, m) AS INT) AS month_no, cohort_size,
       count(DISTINCT person) AS persons, count(*) AS orders, 100.0 * count(DISTINCT person) / cohort_size AS retention_pct
FROM o JOIN f USING (person) JOIN s USING (first_m) WHERE m IS NOT NULL
GROUP BY first_m, m, cohort_size
