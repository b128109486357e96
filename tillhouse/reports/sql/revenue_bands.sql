WITH booked AS (
    SELECT product_name, round(qty * sale.unit_price * (1 - discount_pct), 2) AS net
    FROM fact_sales AS sale
    JOIN dim_date USING (date_key) JOIN dim_store USING (store_key) JOIN dim_product USING (product_key)
)
SELECT product_name, net AS revenue, if(net > 100, 'High', if(net >= 50, 'Medium', 'Low')) AS revenue_label
FROM booked
