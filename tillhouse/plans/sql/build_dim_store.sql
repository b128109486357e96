-- The lists are the demo business's regions and cities.
WITH numbers AS (SELECT row_number() OVER () - 1 AS n FROM dim_store)
SELECT n + 1 AS store_key, printf('S%03d', n + 1) AS store_id,
       printf(if(n % 5 = 0, 'Online CA %d', 'Store %d'), n) AS store_name,
       ['Canada', 'Prairies', 'Ontario', 'BC', 'Alberta'][n % 5 + 1] AS region,
       ['Calgary', 'Edmonton', 'Toronto', 'Vancouver', 'Winnipeg', 'Ottawa'][n % 6 + 1] AS city,
       if(n % 5 = 0, 'Online', 'Retail') AS channel
FROM numbers
