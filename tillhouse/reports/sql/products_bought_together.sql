WITH items AS (
    SELECT DISTINCT order_id, product_key FROM fact_sales WHERE order_id IS NOT NULL AND qty > 0
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_key) AS order_count FROM items
)
SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS pair_orders,
       a.order_count AS orders_a, b.order_count AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.order_count * b.order_count) AS lift
FROM counted AS a JOIN counted AS b ON a.order_id = b.order_id AND a.product_key < b.product_key
GROUP BY product_a, product_b, orders_a, orders_b
HAVING pair_orders >= 3
