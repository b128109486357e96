SELECT full_date, store_name, product_name, visit.* EXCLUDE (traffic_id, date_key, store_key, product_key)
FROM fact_web_traffic AS visit
JOIN dim_date USING (date_key) JOIN dim_store USING (store_key) LEFT JOIN dim_product USING (product_key)
ORDER BY full_date, store_name NULLS LAST, product_name NULLS LAST, traffic_id
LIMIT 20
