WITH booked AS (
    SELECT full_date, channel, round(qty * sale.unit_price * (1 - discount_pct), 2) AS net
    FROM fact_sales AS sale
    JOIN dim_date USING (date_key) JOIN dim_store USING (store_key) JOIN dim_product USING (product_key)
), days AS (
    SELECT full_date, channel, count(*) AS sale_count, sum(net) AS daily_revenue FROM booked GROUP BY ALL
)
SELECT *, sum(daily_revenue) OVER (PARTITION BY channel ORDER BY full_date) AS running_revenue FROM days
