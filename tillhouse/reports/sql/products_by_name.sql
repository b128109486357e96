SELECT product_name, unit_price FROM dim_product
WHERE starts_with(product_name, 'S') OR ends_with(product_name, 'er')
