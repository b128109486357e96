WITH sales AS (
    SELECT DISTINCT ON (sales_id)
           date_trunc('month', full_date)::date AS month_start, change.segment AS segment_at_sale,
           customer.segment AS current_segment, round(qty * unit_price * (1 - discount_pct), 2) AS net
    FROM fact_sales
    JOIN dim_date USING (date_key)
    LEFT JOIN dim_customer AS customer USING (customer_key)
    LEFT JOIN customer_changes AS change ON change.customer_id = customer.customer_id AND effective_date <= full_date
    ORDER BY effective_date DESC, change_id DESC
)
SELECT month_start, segment_at_sale, current_segment, count(*) AS sale_count, sum(net) AS net_revenue
FROM sales
GROUP BY ALL
