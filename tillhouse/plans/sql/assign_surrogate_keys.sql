SELECT sales_id, date_key, row_number() OVER (ORDER BY date_key, sales_id) AS surrogate_key FROM fact_sales
