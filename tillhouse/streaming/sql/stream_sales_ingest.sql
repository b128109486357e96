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
), judged AS (
    SELECT sent_at, message_id NOT IN (SELECT message_id FROM faults) AS valid,
           try_cast(f[7] AS decimal(19, 2)) * try_cast(f[8] AS decimal(10, 2)) AS gross
    FROM fields
)
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) FILTER (valid) AS accepted,
       count(*) FILTER (NOT valid) AS rejected, coalesce(sum(gross) FILTER (valid), 0) AS gross_revenue
FROM judged
GROUP BY ALL
