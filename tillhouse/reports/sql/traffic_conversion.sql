WITH funnel AS (
    SELECT date_trunc('month', full_date)::date AS month_start, store_key, category,
           sum(sessions)::bigint AS sessions, sum(page_views)::bigint AS page_views,
           sum(add_to_carts)::bigint AS add_to_carts, sum(checkouts)::bigint AS checkouts, sum(orders)::bigint AS orders
    FROM fact_web_traffic
    JOIN dim_date USING (date_key) JOIN dim_store USING (store_key) LEFT JOIN dim_product USING (product_key)
    WHERE sessions + page_views + add_to_carts + checkouts + orders IS NOT NULL
    GROUP BY ALL
)
SELECT *, add_to_carts / nullif(sessions, 0) AS cart_rate, checkouts / nullif(add_to_carts, 0) AS checkout_rate,
       orders / nullif(sessions, 0) AS conversion_rate
FROM funnel
