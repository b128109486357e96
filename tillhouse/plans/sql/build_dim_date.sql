WITH days AS (SELECT DATE '2024-01-01' + (row_number() OVER () - 1)::int AS full_date FROM dim_date)
SELECT strftime(full_date, '%Y%m%d')::bigint AS date_key, full_date,
       year(full_date)::int AS year, month(full_date)::int AS month, day(full_date)::int AS day,
       monthname(full_date) AS month_name, quarter(full_date)::int AS quarter
FROM days
