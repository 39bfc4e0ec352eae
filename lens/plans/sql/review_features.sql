WITH b AS (SELECT * FROM {review_base}),
q AS (SELECT quantile_cont(order_value, [0.25, 0.5, 0.75]) AS e FROM b WHERE order_value IS NOT NULL)
SELECT review_id, order_id, review_score, message,
       CAST(length(message) AS INTEGER) AS review_length_chars,
       CAST(len(list_filter(regexp_split_to_array(message, '\s+'), lambda x: x <> '')) AS INTEGER) AS review_length_tokens,
       order_value, delay_days, coalesce(delay_days > 0, false) AS is_late,
       CASE WHEN delay_days > 0 AND delay_days <= 2 THEN '0–2d' WHEN delay_days > 2 AND delay_days <= 5 THEN '3–5d'
            WHEN delay_days > 5 AND delay_days <= 10 THEN '6–10d' WHEN delay_days > 10 THEN '>10d' END AS delay_bucket,
       CAST(CASE WHEN order_value IS NULL THEN NULL WHEN order_value <= e[1] THEN 1 WHEN order_value <= e[2] THEN 2
                 WHEN order_value <= e[3] THEN 3 ELSE 4 END AS INTEGER) AS value_quartile,
       CASE WHEN length(message) > 0 AND length(message) <= 50 THEN '1–50'
            WHEN length(message) > 50 AND length(message) <= 100 THEN '51–100'
            WHEN length(message) > 100 AND length(message) <= 200 THEN '101–200'
            WHEN length(message) > 200 THEN '>200' END AS length_bucket,
       review_score = 5 AS is_5star
FROM b, q
