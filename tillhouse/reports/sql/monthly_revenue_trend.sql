WITH booked AS (
    SELECT full_date, round(qty * sale.unit_price * (1 - discount_pct), 2) AS net
    FROM fact_sales AS sale
    JOIN dim_date USING (date_key) JOIN dim_store USING (store_key) JOIN dim_product USING (product_key)
)
SELECT year(full_date)::int AS year_num, month(full_date)::int AS month_num, sum(net) AS monthly_revenue
FROM booked JOIN dim_date USING (full_date)
GROUP BY ALL
ORDER BY ALL
