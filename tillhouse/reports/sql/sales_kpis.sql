WITH booked AS (
    SELECT qty, discount_pct, round(qty * sale.unit_price * (1 - discount_pct), 2) AS net
    FROM fact_sales AS sale
    JOIN dim_date USING (date_key) JOIN dim_store USING (store_key) JOIN dim_product USING (product_key)
)
SELECT sum(net) AS total_revenue, sum(qty) AS total_quantity, avg(discount_pct) AS avg_discount FROM booked
