WITH booked AS (
    SELECT full_date, round(qty * sale.unit_price * (1 - discount_pct), 2) AS net
    FROM fact_sales AS sale
    JOIN dim_date USING (date_key) JOIN dim_store USING (store_key) JOIN dim_product USING (product_key)
), days AS (
    SELECT full_date, sum(net) AS daily_revenue FROM booked GROUP BY ALL
)
SELECT *, lag(daily_revenue) OVER (ORDER BY full_date) AS prev_day_revenue,
       prev_day_revenue - daily_revenue AS drop_amount,
       if(full_date <= '2023-12-31', 1, if(full_date <= '2024-06-30', 2, 3)) AS run_number
FROM days
QUALIFY drop_amount > 0
