WITH prices AS (
    SELECT DISTINCT ON (product_id, effective_date) product_id, effective_date, unit_price AS list_price
    FROM product_changes WHERE effective_date IS NOT NULL ORDER BY change_id DESC
)
SELECT sales_id, full_date, product.product_id, sale.unit_price, list_price,
       qty * (sale.unit_price - list_price) AS price_gap
FROM fact_sales AS sale
JOIN dim_date USING (date_key)
JOIN dim_product AS product USING (product_key)
ASOF JOIN prices ON prices.product_id = product.product_id AND full_date >= effective_date
WHERE sale.unit_price <> list_price
