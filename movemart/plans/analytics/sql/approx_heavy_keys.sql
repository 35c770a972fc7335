SELECT column_name, key_value, count() AS estimated_rows,
       (sum(count()) OVER (PARTITION BY column_name))::BIGINT AS filled_rows
FROM bronze_order_product
UNPIVOT (key_value FOR column_name IN (order_sfid, product_code, start_market_code))
GROUP BY column_name, key_value
QUALIFY estimated_rows * 100 >= filled_rows
