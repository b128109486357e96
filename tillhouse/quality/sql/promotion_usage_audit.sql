WITH dated AS (SELECT * FROM fact_sales JOIN dim_date USING (date_key))
SELECT promo_key, promo_type, count(sales_id) AS sale_count,
       count(sales_id) FILTER (full_date < start_date) AS early_count,
       count(sales_id) FILTER (full_date > end_date) AS late_count,
       count(sales_id) FILTER (dated.discount_pct IS DISTINCT FROM offer.discount_pct) AS mismatch_count
FROM dim_promotion AS offer LEFT JOIN dated USING (promo_key)
GROUP BY ALL
