WITH whole_orders AS (
    SELECT date_trunc('month', min(full_date))::date AS month_start, count(*) AS lines, sum(qty * unit_price) AS value
    FROM fact_sales JOIN dim_date USING (date_key)
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT month_start, count(*) AS order_count, sum(lines)::bigint AS line_count, avg(value) AS avg_order_value,
       median(value::double) AS median_order_value, max(value) AS max_order_value
FROM whole_orders
GROUP BY ALL
