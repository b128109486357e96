WITH booked AS (
    SELECT year(full_date) AS year_num, channel, category, customer_key,
           round(qty * sale.unit_price * (1 - discount_pct), 2) AS net
    FROM fact_sales AS sale
    JOIN dim_date USING (date_key) JOIN dim_store USING (store_key) JOIN dim_product USING (product_key)
)
SELECT year_num, channel, category,
       grouping(year_num) = 1 AS all_years, grouping(channel) = 1 AS all_channels,
       grouping(category) = 1 AS all_categories,
       count(*) AS sale_count, sum(net) AS net_revenue, count(DISTINCT customer_key) AS unique_customers
FROM booked
GROUP BY CUBE (year_num, channel, category)
HAVING sale_count > 0
