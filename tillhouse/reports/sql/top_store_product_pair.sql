WITH booked AS (
    SELECT store_name, product_name, round(qty * sale.unit_price * (1 - discount_pct), 2) AS net
    FROM fact_sales AS sale
    JOIN dim_date USING (date_key) JOIN dim_store USING (store_key) JOIN dim_product USING (product_key)
)
SELECT store_name, product_name, sum(net) AS total_revenue FROM booked GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, store_name NULLS LAST, product_name NULLS LAST
LIMIT 1
