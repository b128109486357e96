WITH booked AS (
    SELECT category, round(qty * sale.unit_price * (1 - discount_pct), 2) AS net
    FROM fact_sales AS sale
    JOIN dim_date USING (date_key) JOIN dim_store USING (store_key) JOIN dim_product USING (product_key)
)
SELECT category, sum(net) AS total_revenue FROM booked GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, category NULLS LAST
LIMIT 3
