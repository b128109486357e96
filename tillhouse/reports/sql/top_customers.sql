SELECT first_name, last_name, sum(qty * unit_price) AS total_revenue
FROM fact_sales JOIN dim_customer USING (customer_key)
GROUP BY ALL
ORDER BY total_revenue DESC, first_name NULLS LAST, last_name NULLS LAST
LIMIT 5
