WITH booked AS (
    SELECT full_date, channel, category, round(qty * sale.unit_price * (1 - discount_pct), 2) AS net
    FROM fact_sales AS sale
    JOIN dim_date USING (date_key) JOIN dim_store USING (store_key) JOIN dim_product USING (product_key)
), drops AS (
    SELECT full_date, lag(full_date) OVER by_date AS prev_date FROM booked GROUP BY full_date
    WINDOW by_date AS (ORDER BY full_date)
    QUALIFY sum(net) < lag(sum(net)) OVER by_date
), sides AS (
    SELECT drops.*, channel, category, net AS now, 0 AS before FROM drops JOIN booked USING (full_date)
    UNION ALL
    SELECT drops.*, channel, category, 0, net FROM drops JOIN booked ON booked.full_date = prev_date
)
SELECT full_date, prev_date, channel, category, coalesce(sum(now), 0) AS revenue,
       coalesce(sum(before), 0) AS prev_revenue, revenue - prev_revenue AS revenue_change
FROM sides
GROUP BY full_date, prev_date, channel, category
