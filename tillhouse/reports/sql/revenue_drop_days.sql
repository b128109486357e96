WITH booked AS (
    SELECT full_date, round(qty * sale.unit_price * (1 - discount_pct), 2) AS net
    FROM fact_sales AS sale
    JOIN dim_date USING (date_key) JOIN dim_store USING (store_key) JOIN dim_product USING (product_key)
), days AS (
    SELECT full_date, sum(net) AS daily_revenue FROM booked GROUP BY ALL
)
SELECT today.*, before.daily_revenue AS prev_day_revenue
FROM days AS today ASOF JOIN days AS before ON today.full_date > before.full_date
WHERE today.daily_revenue < before.daily_revenue
ORDER BY today.full_date
