SELECT order_sfid, count(DISTINCT case_sfid) AS damage_claims,
       (SELECT -sum(unitprice) FROM (SELECT DISTINCT * FROM bronze_order_product) AS line
        WHERE line.order_sfid = claim.order_sfid AND product_code = 'SETTLEMENT')::DOUBLE AS damage_amount
FROM $damage_claims AS claim
GROUP BY order_sfid
