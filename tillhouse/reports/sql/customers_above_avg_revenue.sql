WITH leaders AS (
    SELECT customer_key, sum(qty * unit_price) AS gross FROM fact_sales GROUP BY customer_key
    QUALIFY gross * count(*) OVER () > sum(gross) OVER ()
)
SELECT first_name, last_name FROM dim_customer SEMI JOIN leaders USING (customer_key)
