SELECT order_sfid, count() AS appeasement_count, (-sum(unitprice))::DOUBLE AS appeasement_amount
FROM bronze_order_product
WHERE product_code = 'APPEASEMENT'
GROUP BY ALL
