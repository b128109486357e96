SELECT promo_type, sum(qty * unit_price * sale.discount_pct) AS total_discount
FROM fact_sales AS sale JOIN dim_promotion USING (promo_key)
GROUP BY ALL
ORDER BY total_discount DESC NULLS LAST, promo_type NULLS LAST
LIMIT 1
