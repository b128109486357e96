SELECT category, count(*) AS sale_count,
       if(count(DISTINCT discount_pct) > 1, regr_intercept(qty, discount_pct), NULL) AS intercept,
       if(count(DISTINCT discount_pct) > 1, regr_slope(qty, discount_pct), NULL) AS slope,
       if(count(DISTINCT discount_pct) > 1 AND count(DISTINCT qty) > 1, regr_r2(qty, discount_pct), NULL) AS r_squared
FROM fact_sales JOIN dim_product USING (product_key)
WHERE qty > 0 AND discount_pct BETWEEN 0 AND 1
GROUP BY category
