SELECT * EXCLUDE (product_key, product_id) FROM dim_product WHERE active
ORDER BY category NULLS LAST, unit_price DESC NULLS LAST
