SELECT DISTINCT store_name AS entity_name, 'Store' AS entitytype FROM dim_store
UNION ALL
SELECT DISTINCT first_name || ' ' || last_name, 'Customer' FROM dim_customer
