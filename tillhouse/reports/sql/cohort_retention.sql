WITH purchases AS (
    SELECT customer_key, segment, full_date,
           date_trunc('month', min(full_date) OVER (PARTITION BY customer_key))::date AS cohort_month
    FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_customer USING (customer_key)
), activity AS (
    SELECT segment, cohort_month, date_diff('month', cohort_month, full_date)::int AS month_offset,
           count(DISTINCT customer_key) AS active_customers
    FROM purchases GROUP BY ALL
)
SELECT *, max(active_customers) FILTER (month_offset = 0) OVER (PARTITION BY segment, cohort_month) AS cohort_size,
       active_customers / cohort_size AS retention_rate
FROM activity
