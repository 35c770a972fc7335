SELECT order_sfid, count() AS damage_claims, (-sum(unitprice))::DOUBLE AS damage_amount
FROM $damage_claims
LEFT JOIN (SELECT * FROM bronze_order_product WHERE product_code = 'SETTLEMENT') USING (order_sfid)
GROUP BY ALL
