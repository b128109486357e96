SELECT sales_id, full_date, store_name, channel, product_name, category, qty, sale.unit_price, discount_pct,
       round(qty * sale.unit_price * (1 - discount_pct), 2) AS revenue
FROM fact_sales AS sale
JOIN dim_date USING (date_key) JOIN dim_store USING (store_key) JOIN dim_product USING (product_key)
