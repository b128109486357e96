WITH products AS (
    SELECT category, active,
           NOT EXISTS (FROM fact_sales WHERE product_key = product.product_key) AS unsold,
           EXISTS (FROM fact_web_traffic WHERE product_key = product.product_key AND page_views > 0) AS viewed
    FROM dim_product AS product
)
SELECT category, active, count(*) AS product_count, count(*) FILTER (unsold) AS unsold_count,
       count(*) FILTER (unsold AND viewed) AS viewed_unsold_count, unsold_count / product_count AS unsold_share
FROM products
GROUP BY category, active
