SELECT product_name, unit_price FROM dim_product
QUALIFY unit_price * count(unit_price) OVER () > sum(unit_price) OVER ()
