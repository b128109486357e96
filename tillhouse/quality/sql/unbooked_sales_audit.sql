SELECT sales_id, date_key, store_key, product_key,
       date_key NOT IN (SELECT date_key FROM dim_date) AS unknown_date,
       store_key NOT IN (SELECT store_key FROM dim_store) AS unknown_store,
       product_key NOT IN (SELECT product_key FROM dim_product) AS unknown_product,
       round(qty * unit_price * (1 - discount_pct), 2) AS revenue
FROM fact_sales
WHERE unknown_date OR unknown_store OR unknown_product
