-- The lines that the legacy rule looks at.
SELECT *, completed AND product_code <> 'TIP' AND product_code <> 'LEGACY_FEE' AS billable
FROM $matched_lines
WHERE old_system AND family <> 'Reduction' AND NOT contains(lower(order_product_status), 'removed')
