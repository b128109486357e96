SELECT category, subcategory, avg(unit_price) AS avg_price, count(*) AS product_count FROM dim_product GROUP BY ALL
