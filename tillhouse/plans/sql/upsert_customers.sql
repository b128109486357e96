WITH latest AS (
    SELECT DISTINCT ON (customer_id) customer_id, first_name, last_name, email, segment, signup_date
    FROM customer_changes
    WHERE customer_id IS NOT NULL AND effective_date IS NOT NULL
    ORDER BY effective_date DESC, change_id DESC
), updated AS (
    SELECT customer_key, latest.* FROM dim_customer JOIN latest USING (customer_id)
    EXCEPT
    SELECT * FROM dim_customer
)
SELECT *, 'updated' AS action FROM updated
UNION ALL
SELECT *, 'unchanged' FROM dim_customer ANTI JOIN updated USING (customer_key)
UNION ALL
SELECT (SELECT coalesce(max(customer_key), 0) FROM dim_customer) + row_number() OVER (ORDER BY customer_id), *,
       'inserted'
FROM latest ANTI JOIN dim_customer USING (customer_id)
