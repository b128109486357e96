-- DuckDB averages decimals as doubles, so the mean is rounded in whole millionths.
WITH booked AS (
    SELECT sales_id, round(qty * sale.unit_price * (1 - discount_pct), 2) AS net
    FROM fact_sales AS sale
    JOIN dim_date USING (date_key) JOIN dim_store USING (store_key) JOIN dim_product USING (product_key)
), overall AS (
    SELECT (sum(net) * 1000000)::hugeint AS millionths, count(net) AS n FROM booked
), mean AS (
    SELECT (sign(millionths) * ((2 * abs(millionths) + n) // (2 * n)))::decimal(24, 0) * 0.000001 FROM overall
)
SELECT sales_id, net AS revenue, net - (FROM mean) AS diff_from_avg FROM booked
