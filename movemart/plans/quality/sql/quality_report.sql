WITH checks (check_name, offenders) AS (
    SELECT 'repeated_confirmation_number', count(confirmation_number)
    FROM (SELECT confirmation_number FROM bronze_order GROUP BY ALL HAVING count() > 1)
    UNION ALL SELECT 'repeated_product_code', count(product_code)
    FROM (SELECT product_code FROM bronze_product GROUP BY ALL HAVING count() > 1)
    UNION ALL SELECT 'repeated_market_code', count(market_code)
    FROM (SELECT market_code FROM bronze_market GROUP BY ALL HAVING count() > 1)
    UNION ALL SELECT 'repeated_account_sfid', count(account_sfid)
    FROM (SELECT account_sfid FROM bronze_account GROUP BY ALL HAVING count() > 1)
    UNION ALL SELECT 'orphan_lines', count()
    FROM bronze_order_product ANTI JOIN bronze_order USING (order_sfid)
    UNION ALL SELECT 'several_packages', count(order_sfid)
    FROM (
        SELECT order_sfid FROM bronze_order_product
        WHERE order_product_status <> 'REMOVED'
          AND product_code IN (SELECT product_code FROM bronze_product WHERE family = 'Package')
        GROUP BY ALL HAVING count() > 1
    )
    UNION ALL SELECT 'damage_fanout', count()
    FROM (
        SELECT order_sfid FROM $damage_claims JOIN bronze_order_product USING (order_sfid)
        WHERE product_code = 'SETTLEMENT'
        GROUP BY ALL HAVING count() > 1
    )
)
SELECT *, offenders = 0 AS passed FROM checks
