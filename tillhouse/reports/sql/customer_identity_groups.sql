WITH RECURSIVE handles AS (
    SELECT customer_key, 'id ' || customer_id AS handle FROM dim_customer WHERE customer_id <> ''
    UNION ALL
    SELECT customer_key, 'mail ' || lower(trim(email, ' ')) FROM dim_customer WHERE contains(email, '@')
), spokes AS (
    SELECT customer_key, min(customer_key) OVER (PARTITION BY handle) AS hub FROM handles
), links(one, other) AS (
    SELECT customer_key, hub FROM spokes UNION SELECT hub, customer_key FROM spokes
), reached(origin, customer_key) AS (
    SELECT customer_key, customer_key
    FROM dim_customer ANTI JOIN (SELECT * FROM spokes WHERE hub < customer_key) USING (customer_key)
    UNION
    SELECT origin, other FROM reached JOIN links ON one = customer_key WHERE other > origin
), members AS (
    SELECT customer_key, min(origin) AS group_key FROM reached GROUP BY ALL
), spending AS (
    SELECT customer_key, sum(qty * unit_price) AS gross FROM fact_sales GROUP BY ALL
)
SELECT customer_key, group_key, count(*) OVER person AS group_size,
       coalesce(sum(gross) OVER person, 0) AS group_revenue
FROM members LEFT JOIN spending USING (customer_key)
WINDOW person AS (PARTITION BY group_key)
