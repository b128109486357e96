SELECT sales_id, min(sales_id) OVER same_content AS original_sales_id, order_id,
       count(*) OVER same_content AS copies, qty * unit_price AS revenue
FROM fact_sales
WHERE order_id IS NOT NULL
WINDOW same_content AS (
    PARTITION BY date_key, customer_key, product_key, store_key, promo_key, order_id, qty, unit_price, discount_pct
)
QUALIFY sales_id <> original_sales_id
