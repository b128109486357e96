WITH winners AS (
    SELECT customer_id, effective_date, segment FROM customer_changes
    WHERE customer_id IS NOT NULL AND effective_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, effective_date ORDER BY change_id DESC) = 1
), openings AS (
    SELECT * FROM winners
    WINDOW by_date AS (PARTITION BY customer_id ORDER BY effective_date)
    QUALIFY row_number() OVER by_date = 1 OR segment IS DISTINCT FROM lag(segment) OVER by_date
)
SELECT customer_id, (row_number() OVER by_date)::int AS version, segment, effective_date AS valid_from,
       lead(effective_date) OVER by_date AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW by_date AS (PARTITION BY customer_id ORDER BY effective_date)
