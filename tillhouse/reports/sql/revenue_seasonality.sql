WITH sold AS (
    SELECT category, full_date, sum(round(qty * sale.unit_price * (1 - discount_pct), 2)) AS revenue
    FROM fact_sales AS sale
    JOIN dim_date USING (date_key) JOIN dim_store USING (store_key) JOIN dim_product USING (product_key)
    GROUP BY ALL
), spans AS (
    SELECT category, unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::date AS full_date
    FROM sold GROUP BY category
), days AS (
    SELECT spans.*, coalesce(revenue, 0) AS revenue
    FROM spans LEFT JOIN sold ON sold.category IS NOT DISTINCT FROM spans.category AND sold.full_date = spans.full_date
), means AS (
    SELECT *, avg(revenue) OVER (PARTITION BY category) AS overall,
           avg(revenue) OVER (PARTITION BY category, dayofweek(full_date)) AS on_weekday,
           avg(revenue) OVER (PARTITION BY category, month(full_date)) AS in_month
    FROM days
)
SELECT category, full_date, revenue,
       if(overall > 0, on_weekday / overall, NULL) AS weekday_index,
       if(overall > 0, in_month / overall, NULL) AS month_index,
       if(weekday_index > 0 AND month_index > 0, revenue / (weekday_index * month_index), NULL) AS adjusted_revenue
FROM means
