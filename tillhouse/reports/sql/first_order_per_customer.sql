SELECT DISTINCT ON (customer_key) customer_key, order_id, date_key, 1 AS rn
FROM fact_sales
ORDER BY date_key, order_id NULLS LAST
