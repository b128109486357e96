SELECT customer_key, count(*) AS sale_count, sum(qty * unit_price) AS total_revenue,
       min(date_key) AS first_date_key, max(date_key) AS last_date_key,
       first(order_id ORDER BY date_key, order_id NULLS LAST) AS first_order_id
FROM fact_sales
GROUP BY customer_key
