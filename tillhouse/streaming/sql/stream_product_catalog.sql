SELECT DISTINCT ON (product_id)
       product_id, product_name, category, subcategory, unit_price, active, effective_date, change_id
FROM product_changes
WHERE product_id IS NOT NULL AND effective_date IS NOT NULL
ORDER BY effective_date DESC, change_id DESC
