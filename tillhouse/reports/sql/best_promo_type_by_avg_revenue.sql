SELECT promo_type, avg(qty * unit_price * (1 - sale.discount_pct)) AS avg_revenue
FROM fact_sales AS sale JOIN dim_promotion USING (promo_key)
GROUP BY ALL
ORDER BY avg_revenue DESC NULLS LAST, promo_type NULLS LAST
LIMIT 1
