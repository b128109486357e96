SELECT 'dim_customer' AS tbl, 'customer_id' AS col, 'unique' AS test, customer_key AS row_key FROM dim_customer
QUALIFY count(customer_id) OVER (PARTITION BY customer_id) > 1
UNION ALL
SELECT 'dim_product', 'product_id', 'unique', product_key FROM dim_product
QUALIFY count(product_id) OVER (PARTITION BY product_id) > 1
UNION ALL
SELECT 'dim_store', 'store_id', 'unique', store_key FROM dim_store
QUALIFY count(store_id) OVER (PARTITION BY store_id) > 1
UNION ALL
SELECT 'dim_promotion', 'promo_id', 'unique', promo_key FROM dim_promotion
QUALIFY count(promo_id) OVER (PARTITION BY promo_id) > 1
UNION ALL
SELECT 'dim_customer', 'segment', 'accepted_values', customer_key FROM dim_customer
WHERE segment NOT IN ('Consumer', 'SMB', 'Enterprise')
UNION ALL
SELECT 'dim_store', 'channel', 'accepted_values', store_key FROM dim_store
WHERE channel NOT IN ('Online', 'Retail')
UNION ALL
SELECT 'dim_promotion', 'promo_type', 'accepted_values', promo_key FROM dim_promotion
WHERE promo_type NOT IN ('Loyalty', 'Discount', 'Bundle', 'BOGO', 'None')
UNION ALL
SELECT 'dim_promotion', 'discount_pct', 'range', promo_key FROM dim_promotion
WHERE discount_pct < 0 OR discount_pct > 1
UNION ALL
SELECT 'dim_promotion', 'end_date', 'range', promo_key FROM dim_promotion
WHERE end_date < start_date
UNION ALL
SELECT 'fact_sales', 'discount_pct', 'range', sales_id FROM fact_sales
WHERE discount_pct < 0 OR discount_pct > 1
