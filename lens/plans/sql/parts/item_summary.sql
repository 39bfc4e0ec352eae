(SELECT i.order_id, CAST(sum(i.price) AS DECIMAL(22,2)) AS order_value,
        avg(CAST(i.freight_value AS DOUBLE)) AS avg_freight, avg(p.product_weight_g) AS avg_weight_g,
        count(DISTINCT coalesce(c.product_category_name_english, 'Unknown')) AS distinct_categories,
        count(*) AS item_count,
        array_to_string(list_sort(list_distinct(list(coalesce(c.product_category_name_english, 'Unknown')))), ', ') AS category_list
 FROM {items} AS i
 LEFT JOIN products AS p ON i.product_id = p.product_id
 LEFT JOIN category_names AS c ON p.product_category_name = c.product_category_name
 GROUP BY i.order_id)
