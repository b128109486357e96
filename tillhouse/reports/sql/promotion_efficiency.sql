WITH totals AS (
    SELECT promo_type, count(*) AS sale_count, sum(qty * unit_price) AS gross_revenue,
           sum(qty * unit_price * sale.discount_pct) AS total_discount,
           gross_revenue - total_discount AS net_revenue, net_revenue / sale_count AS avg_revenue
    FROM fact_sales AS sale JOIN dim_promotion USING (promo_key)
    WHERE sale.discount_pct IS NOT NULL
    GROUP BY promo_type
)
SELECT *, total_discount / nullif(gross_revenue, 0) AS discount_depth,
       net_revenue / nullif(total_discount, 0) AS revenue_per_discount,
       (rank() OVER (ORDER BY avg_revenue DESC))::int AS revenue_rank,
       (rank() OVER (ORDER BY total_discount DESC))::int AS discount_rank
FROM totals
