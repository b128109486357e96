WITH buyers AS (
    SELECT customer_key, (max(max(full_date)) OVER () - max(full_date))::int AS recency_days,
           count(DISTINCT order_id) AS order_count, sum(qty * unit_price) AS total_revenue
    FROM fact_sales JOIN dim_date USING (date_key)
    WHERE customer_key IS NOT NULL
    GROUP BY customer_key
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::int AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::int AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // count(*) OVER ())::int AS m_score
FROM buyers
