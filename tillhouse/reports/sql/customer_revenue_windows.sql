WITH sales AS (SELECT customer_key, order_id, qty * unit_price AS revenue FROM fact_sales)
SELECT *, sum(revenue) OVER customer AS total_revenue_per_customer,
       avg(revenue) OVER customer AS avg_order_value_per_customer
FROM sales
WINDOW customer AS (PARTITION BY customer_key)
