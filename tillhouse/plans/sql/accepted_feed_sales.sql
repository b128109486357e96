-- The sales that a load of the feed appends, apart from their new keys.
WITH fields AS (
    SELECT DISTINCT message_id, sent_at, line, [trim(field, ' ') FOR field IN string_split(line, '|')] AS f
    FROM sales_feed
), rules(place, col, required, syntax) AS (
    VALUES (1, 'date_key', true, '[0-9]{1,18}'),
           (2, 'customer_key', false, '[0-9]{1,18}'),
           (3, 'product_key', true, '[0-9]{1,18}'),
           (4, 'store_key', true, '[0-9]{1,18}'),
           (5, 'promo_key', false, '[0-9]{1,18}'),
           (7, 'qty', true, '-?[0-9]{1,8}(\.[0-9]{1,2})?'),
           (8, 'unit_price', true, '-?[0-9]{1,8}(\.[0-9]{1,2})?'),
           (9, 'discount_pct', false, '-?[0-9]{1,3}(\.[0-9]{1,2})?')
), faults AS (
    SELECT message_id, line, 0 AS place, 'field_count' AS reason, NULL AS col
    FROM fields WHERE line IS NULL OR len(f) NOT IN (8, 9)
    UNION ALL
    SELECT message_id, line, place, if(f[place] = '', 'missing', 'malformed'), col
    FROM fields JOIN rules ON if(f[place] = '', required, NOT regexp_full_match(f[place], syntax))
), valid AS (
    SELECT message_id, [nullif(field, '') FOR field IN f] AS f FROM fields ANTI JOIN faults USING (message_id)
)
SELECT message_id, f[1]::bigint AS date_key, f[2]::bigint AS customer_key, f[3]::bigint AS product_key,
       f[4]::bigint AS store_key, f[5]::bigint AS promo_key, f[6] AS order_id, f[7]::decimal(10, 2) AS qty,
       f[8]::decimal(10, 2) AS unit_price, if(len(f) = 8, '0', f[9])::decimal(5, 2) AS discount_pct
FROM valid
