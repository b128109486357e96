WITH booked AS (
    SELECT full_date, channel, category, qty, customer_key, round(qty * sale.unit_price * (1 - discount_pct), 2) AS net
    FROM fact_sales AS sale
    JOIN dim_date USING (date_key) JOIN dim_store USING (store_key) JOIN dim_product USING (product_key)
)
SELECT full_date, channel, category, count(*) AS sale_count, sum(qty) AS quantity, sum(net) AS net_revenue,
       count(DISTINCT customer_key) AS unique_customers
FROM booked
GROUP BY ALL
