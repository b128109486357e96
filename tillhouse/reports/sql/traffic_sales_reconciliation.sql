WITH visits AS (
    SELECT date_key, store_key, product_key, sum(sessions)::bigint AS sessions, sum(orders)::bigint AS web_orders
    FROM fact_web_traffic WHERE product_key IS NOT NULL GROUP BY ALL
), sales AS (
    SELECT date_key, store_key, product_key, count(*) AS lines, sum(qty * unit_price) AS gross
    FROM fact_sales GROUP BY ALL
)
SELECT date_key, store_key, product_key, sessions, web_orders,
       coalesce(lines, 0) AS sale_count, coalesce(gross, 0) AS gross_revenue,
       if(visits.date_key IS NULL, 'sales_only', if(sales.date_key IS NULL, 'traffic_only', 'both')) AS status
FROM visits FULL JOIN sales USING (date_key, store_key, product_key)
WHERE store_key IN (SELECT store_key FROM dim_store WHERE channel = 'Online')
