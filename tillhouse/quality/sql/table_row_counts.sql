FROM (VALUES
    ('DIM_DATE', (SELECT count(*) FROM dim_date)),
    ('DIM_CUSTOMER', (SELECT count(*) FROM dim_customer)),
    ('DIM_PRODUCT', (SELECT count(*) FROM dim_product)),
    ('DIM_STORE', (SELECT count(*) FROM dim_store)),
    ('DIM_PROMOTION', (SELECT count(*) FROM dim_promotion)),
    ('FACT_SALES', (SELECT count(*) FROM fact_sales)),
    ('FACT_WEB_TRAFFIC', (SELECT count(*) FROM fact_web_traffic))
) AS counts(tbl, cnt)
