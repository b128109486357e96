FROM (VALUES
    ('dim_date', 'primary_key', 'date_key', (SELECT count(*) FROM (
        FROM dim_date QUALIFY date_key IS NULL OR count(*) OVER (PARTITION BY date_key) > 1))),
    ('dim_customer', 'primary_key', 'customer_key', (SELECT count(*) FROM (
        FROM dim_customer QUALIFY customer_key IS NULL OR count(*) OVER (PARTITION BY customer_key) > 1))),
    ('dim_product', 'primary_key', 'product_key', (SELECT count(*) FROM (
        FROM dim_product QUALIFY product_key IS NULL OR count(*) OVER (PARTITION BY product_key) > 1))),
    ('dim_store', 'primary_key', 'store_key', (SELECT count(*) FROM (
        FROM dim_store QUALIFY store_key IS NULL OR count(*) OVER (PARTITION BY store_key) > 1))),
    ('dim_promotion', 'primary_key', 'promo_key', (SELECT count(*) FROM (
        FROM dim_promotion QUALIFY promo_key IS NULL OR count(*) OVER (PARTITION BY promo_key) > 1))),
    ('fact_sales', 'primary_key', 'sales_id', (SELECT count(*) FROM (
        FROM fact_sales QUALIFY sales_id IS NULL OR count(*) OVER (PARTITION BY sales_id) > 1))),
    ('fact_web_traffic', 'primary_key', 'traffic_id', (SELECT count(*) FROM (
        FROM fact_web_traffic QUALIFY traffic_id IS NULL OR count(*) OVER (PARTITION BY traffic_id) > 1))),
    ('dim_date', 'not_null', 'full_date', (SELECT count(*) - count(full_date) FROM dim_date)),
    ('dim_date', 'not_null', 'year', (SELECT count(*) - count(year) FROM dim_date)),
    ('dim_date', 'not_null', 'month', (SELECT count(*) - count(month) FROM dim_date)),
    ('dim_date', 'not_null', 'day', (SELECT count(*) - count(day) FROM dim_date)),
    ('fact_sales', 'not_null', 'date_key', (SELECT count(*) - count(date_key) FROM fact_sales)),
    ('fact_sales', 'not_null', 'product_key', (SELECT count(*) - count(product_key) FROM fact_sales)),
    ('fact_sales', 'not_null', 'store_key', (SELECT count(*) - count(store_key) FROM fact_sales)),
    ('fact_sales', 'not_null', 'qty', (SELECT count(*) - count(qty) FROM fact_sales)),
    ('fact_sales', 'not_null', 'unit_price', (SELECT count(*) - count(unit_price) FROM fact_sales)),
    ('fact_web_traffic', 'not_null', 'date_key', (SELECT count(*) - count(date_key) FROM fact_web_traffic)),
    ('fact_web_traffic', 'not_null', 'store_key', (SELECT count(*) - count(store_key) FROM fact_web_traffic)),
    ('fact_sales', 'foreign_key', 'date_key',
        (SELECT count(date_key) FROM fact_sales ANTI JOIN dim_date USING (date_key))),
    ('fact_sales', 'foreign_key', 'customer_key',
        (SELECT count(customer_key) FROM fact_sales ANTI JOIN dim_customer USING (customer_key))),
    ('fact_sales', 'foreign_key', 'product_key',
        (SELECT count(product_key) FROM fact_sales ANTI JOIN dim_product USING (product_key))),
    ('fact_sales', 'foreign_key', 'store_key',
        (SELECT count(store_key) FROM fact_sales ANTI JOIN dim_store USING (store_key))),
    ('fact_sales', 'foreign_key', 'promo_key',
        (SELECT count(promo_key) FROM fact_sales ANTI JOIN dim_promotion USING (promo_key))),
    ('fact_web_traffic', 'foreign_key', 'date_key',
        (SELECT count(date_key) FROM fact_web_traffic ANTI JOIN dim_date USING (date_key))),
    ('fact_web_traffic', 'foreign_key', 'store_key',
        (SELECT count(store_key) FROM fact_web_traffic ANTI JOIN dim_store USING (store_key))),
    ('fact_web_traffic', 'foreign_key', 'product_key',
        (SELECT count(product_key) FROM fact_web_traffic ANTI JOIN dim_product USING (product_key)))
) AS checks(tbl, rule, col, violations)
