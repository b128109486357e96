WITH booked AS (
    SELECT product_key, category, full_date, round(qty * sale.unit_price * (1 - discount_pct), 2) AS net
    FROM fact_sales AS sale
    JOIN dim_date USING (date_key) JOIN dim_store USING (store_key) JOIN dim_product USING (product_key)
), sold AS (
    SELECT product_key, category, date_trunc('month', full_date)::date AS month_start, sum(net) AS net
    FROM booked GROUP BY ALL
), spans AS (
    SELECT product_key, category,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::date AS month_start
    FROM sold GROUP BY product_key, category
), months AS (
    SELECT product_key, month_start, spans.category, coalesce(net, 0) AS monthly_revenue
    FROM spans LEFT JOIN sold USING (product_key, month_start)
)
SELECT *, lag(monthly_revenue) OVER by_month AS prev_month_revenue,
       sum(monthly_revenue) OVER by_month AS running_revenue,
       (rank() OVER (PARTITION BY month_start, category ORDER BY monthly_revenue DESC))::int AS category_rank
FROM months
WINDOW by_month AS (PARTITION BY product_key ORDER BY month_start)
