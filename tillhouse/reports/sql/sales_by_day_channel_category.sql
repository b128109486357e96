WITH booked AS (
    SELECT full_date, channel, category, round(qty * sale.unit_price * (1 - discount_pct), 2) AS net
    FROM fact_sales AS sale
    JOIN dim_date USING (date_key) JOIN dim_store USING (store_key) JOIN dim_product USING (product_key)
)
SELECT full_date, channel, category, sum(net) AS sales FROM booked GROUP BY ALL
ORDER BY full_date, channel NULLS LAST, category NULLS LAST
LIMIT 20
