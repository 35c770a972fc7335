-- Every combination of a line, its order and its catalogue entry, if it has one.
SELECT line.*, header.confirmation_number, header.order_status, header.affiliated_partner_sfid,
       item.name AS product_name, item.family,
       item.family <> 'Reduction' AND item.family <> 'Tip' AS sellable,
       line.order_product_status <> 'REMOVED' AND line.order_product_status <> 'CANCELLED' AS live,
       line.package_quote_uuid IS NOT NULL AS quoted,
       line.pricing_strategy_code IS NOT DISTINCT FROM 'FIXED' AS fixed,
       header.order_status = 'COMPLETED' AS completed,
       contains(lower(header.confirmation_number), 'ord') AS old_system,
       line.unitprice
           * if(fixed OR header.affiliated_partner_sfid IS NOT NULL, 1, line.estimated_duration) AS worth
FROM bronze_order_product AS line
JOIN bronze_order AS header USING (order_sfid)
LEFT JOIN bronze_product AS item USING (product_code)
