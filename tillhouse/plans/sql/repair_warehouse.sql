WITH sales AS (
    SELECT *, qty * unit_price AS gross,
           CASE WHEN order_id IS NOT NULL AND sales_id > min(sales_id) OVER (
                         PARTITION BY date_key, customer_key, product_key, store_key, promo_key, order_id, qty,
                                      unit_price, discount_pct) THEN 'repeat'
                WHEN date_key NOT IN (SELECT date_key FROM dim_date) THEN 'undated' END AS action
    FROM fact_sales
), traffic AS (
    SELECT *, CASE WHEN date_key NOT IN (SELECT date_key FROM dim_date) THEN 'undated' END AS action
    FROM fact_web_traffic
), uses AS (
    SELECT unnest(['dim_customer', 'dim_product', 'dim_store', 'dim_promotion']) AS tbl,
           unnest([customer_key, product_key, store_key, promo_key]) AS row_key, gross
    FROM sales WHERE action IS NULL
    UNION ALL
    SELECT unnest(['dim_product', 'dim_store']), unnest([product_key, store_key]), NULL FROM traffic WHERE action IS NULL
), known(tbl, row_key) AS (
    SELECT 'dim_customer', customer_key FROM dim_customer UNION ALL SELECT 'dim_product', product_key FROM dim_product
    UNION ALL SELECT 'dim_store', store_key FROM dim_store UNION ALL SELECT 'dim_promotion', promo_key FROM dim_promotion
)
SELECT 'fact_sales' AS tbl, sales_id AS row_key, action, 1 AS sale_count, gross AS gross_revenue
FROM sales WHERE action IS NOT NULL
UNION ALL
SELECT 'fact_web_traffic', traffic_id, action, 0, 0 FROM traffic WHERE action IS NOT NULL
UNION ALL
SELECT tbl, row_key, 'placeholder', count(gross), coalesce(sum(gross), 0)
FROM uses ANTI JOIN known USING (tbl, row_key) WHERE row_key IS NOT NULL GROUP BY tbl, row_key
