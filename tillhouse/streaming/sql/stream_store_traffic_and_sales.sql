WITH weeks AS (
    SELECT date_key, date_trunc('week', full_date)::date AS week_start FROM dim_date
), visits AS (
    SELECT store_key, week_start, sum(sessions) AS visits, sum(page_views) AS views, sum(orders) AS ordered
    FROM fact_web_traffic JOIN weeks USING (date_key) JOIN dim_store USING (store_key) GROUP BY ALL
), sales AS (
    SELECT store_key, week_start, count(*) AS lines, sum(qty * unit_price) AS gross
    FROM fact_sales JOIN weeks USING (date_key) JOIN dim_store USING (store_key) GROUP BY ALL
)
SELECT store_key, week_start, coalesce(visits, 0)::bigint AS sessions, coalesce(views, 0)::bigint AS page_views,
       coalesce(ordered, 0)::bigint AS web_orders, coalesce(lines, 0) AS sale_count,
       coalesce(gross, 0) AS gross_revenue, gross_revenue / nullif(sessions, 0) AS revenue_per_session
FROM visits FULL JOIN sales USING (store_key, week_start)
