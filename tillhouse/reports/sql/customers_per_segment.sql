SELECT segment, count(*) AS customer_count FROM dim_customer GROUP BY ALL ORDER BY customer_count DESC
