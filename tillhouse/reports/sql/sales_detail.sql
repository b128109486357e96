SELECT first_name || ' ' || last_name AS customer_name, product_name, store_name, qty * sale.unit_price AS revenue
FROM fact_sales AS sale
JOIN dim_customer USING (customer_key) JOIN dim_product USING (product_key) JOIN dim_store USING (store_key)
