SELECT confirmation_number, product_code, product_name AS name
FROM $matched_lines
WHERE family = 'Package' AND order_product_status <> 'REMOVED'
