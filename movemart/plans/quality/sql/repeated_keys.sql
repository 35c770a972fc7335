WITH keys (table_name, column_name, key_value, whole_row) AS (
    SELECT 'bronze_order', 'order_sfid', order_sfid, t::VARCHAR FROM bronze_order AS t
    UNION ALL SELECT 'bronze_order', 'order_code', order_code, t::VARCHAR FROM bronze_order AS t
    UNION ALL SELECT 'bronze_order', 'confirmation_number', confirmation_number, t::VARCHAR
    FROM bronze_order AS t
    UNION ALL SELECT 'bronze_order_product', 'order_product_sfid', order_product_sfid, t::VARCHAR
    FROM bronze_order_product AS t
    UNION ALL SELECT 'bronze_order_product', 'order_product_uuid', order_product_uuid, t::VARCHAR
    FROM bronze_order_product AS t
    UNION ALL SELECT 'bronze_job_slot', 'job_slot_sfid', job_slot_sfid, t::VARCHAR FROM bronze_job_slot AS t
    UNION ALL SELECT 'bronze_product', 'product_code', product_code, t::VARCHAR FROM bronze_product AS t
    UNION ALL SELECT 'bronze_market', 'market_code', market_code, t::VARCHAR FROM bronze_market AS t
    UNION ALL SELECT 'bronze_account', 'account_sfid', account_sfid, t::VARCHAR FROM bronze_account AS t
)
SELECT table_name, column_name, key_value, count() AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM keys
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count() > 1
