WITH booked AS (
    SELECT category, product_name, round(qty * sale.unit_price * (1 - discount_pct), 2) AS net
    FROM fact_sales AS sale
    JOIN dim_date USING (date_key) JOIN dim_store USING (store_key) JOIN dim_product USING (product_key)
), totals AS (
    SELECT category, product_name, sum(net) AS total_revenue FROM booked GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY category ORDER BY total_revenue DESC NULLS LAST))::int AS revenue_rank
FROM totals
