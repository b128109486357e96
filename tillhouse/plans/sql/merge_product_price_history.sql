WITH winners AS (
    SELECT product_id, effective_date, unit_price FROM product_changes
    WHERE product_id IS NOT NULL AND effective_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, effective_date ORDER BY change_id DESC) = 1
), openings AS (
    SELECT * FROM winners
    WINDOW by_date AS (PARTITION BY product_id ORDER BY effective_date)
    QUALIFY row_number() OVER by_date = 1 OR unit_price IS DISTINCT FROM lag(unit_price) OVER by_date
)
SELECT product_id, unit_price, effective_date AS valid_from,
       lead(effective_date) OVER (PARTITION BY product_id ORDER BY effective_date) AS valid_to,
       valid_to IS NULL AS is_current
FROM openings
