SELECT store_name, sum(qty * unit_price) AS total_sales, count(DISTINCT customer_key) AS unique_customers
FROM fact_sales JOIN dim_store USING (store_key)
GROUP BY ALL
ORDER BY total_sales DESC
