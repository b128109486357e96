SELECT product_name, category, unit_price FROM dim_product ANTI JOIN fact_sales USING (product_key)
