-- The lists are the demo business's promotion types and their discounts.
WITH numbers AS (SELECT row_number() OVER () - 1 AS n FROM dim_promotion)
SELECT n + 1 AS promo_key, printf('PR%03d', n + 10) AS promo_id,
       ['Loyalty', 'Discount', 'Bundle', 'BOGO', 'None'][n % 5 + 1] AS promo_type,
       [0.03, 0.10, 0.15, 0.50, 0.00][n % 5 + 1] AS discount_pct,
       DATE '2024-01-01' + (n % 60)::int AS start_date, start_date + if(promo_type = 'BOGO', 2, 10) AS end_date
FROM numbers
