WITH totals AS (
    SELECT customer_key, sum(qty * unit_price) AS total_revenue
    FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY ALL
)
SELECT *, rank() OVER richest_first AS revenue_rank,
       total_revenue / nullif(sum(total_revenue) OVER (), 0) AS revenue_share,
       sum(total_revenue) OVER richest_first / nullif(sum(total_revenue) OVER (), 0) AS cumulative_share
FROM totals
WINDOW richest_first AS (ORDER BY total_revenue DESC)
