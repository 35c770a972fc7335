SELECT DISTINCT ON (confirmation_number) confirmation_number, product_code, product_name AS name,
       count(DISTINCT order_product_sfid) OVER (PARTITION BY confirmation_number) AS package_lines
FROM $matched_lines
WHERE family = 'Package' AND order_product_status <> 'REMOVED' AND confirmation_number IS NOT NULL
ORDER BY created_ts NULLS LAST, order_product_sfid, product_name NULLS LAST
