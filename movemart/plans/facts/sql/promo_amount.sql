SELECT confirmation_number, sum(unitprice)::DOUBLE AS promo_amount, count() AS number_of_promos
FROM bronze_order_product
JOIN bronze_order USING (order_sfid)
WHERE product_code = 'PROMOCODE' AND order_product_status <> 'REMOVED'
GROUP BY ALL
