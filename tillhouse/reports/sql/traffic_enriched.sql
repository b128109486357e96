SELECT traffic_id, full_date, store_name, product_name, sessions, page_views, add_to_carts, checkouts, orders
FROM fact_web_traffic
JOIN dim_date USING (date_key) JOIN dim_store USING (store_key) LEFT JOIN dim_product USING (product_key)
