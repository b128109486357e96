FROM (VALUES
    ('DIM_DATE', (SELECT count(*) FROM dim_date)),
    ('DIM_CUSTOMER', (SELECT count(*) FROM dim_customer)),
    ('DIM_PRODUCT', (SELECT count(*) FROM dim_product)),
    ('DIM_STORE', (SELECT count(*) FROM dim_store)),
    ('DIM_PROMOTION', (SELECT count(*) FROM dim_promotion)),
    ('FACT_SALES', (SELECT count(*) FROM fact_sales)),
    ('FACT_WEB_TRAFFIC', (SELECT count(*) FROM fact_web_traffic)),
    ('V_SALES_ENRICHED', (
        SELECT count(*) FROM fact_sales
        JOIN dim_date USING (date_key) JOIN dim_store USING (store_key) JOIN dim_product USING (product_key))),
    ('V_TRAFFIC_ENRICHED', (
        SELECT count(*) FROM fact_web_traffic JOIN dim_date USING (date_key) JOIN dim_store USING (store_key)))
) AS counts(tbl, cnt)
