WITH copies (table_name, id, n) AS (
    SELECT 'bronze_order', order_sfid, n FROM (SELECT *, count() AS n FROM bronze_order GROUP BY ALL)
    UNION ALL SELECT 'bronze_order_product', order_product_sfid, n
    FROM (SELECT *, count() AS n FROM bronze_order_product GROUP BY ALL)
    UNION ALL SELECT 'bronze_order_product_location', order_product_sfid, n
    FROM (SELECT *, count() AS n FROM bronze_order_product_location GROUP BY ALL)
    UNION ALL SELECT 'bronze_location', location_sfid, n
    FROM (SELECT *, count() AS n FROM bronze_location GROUP BY ALL)
    UNION ALL SELECT 'bronze_product', product_code, n
    FROM (SELECT *, count() AS n FROM bronze_product GROUP BY ALL)
    UNION ALL SELECT 'bronze_job_slot', job_slot_sfid, n
    FROM (SELECT *, count() AS n FROM bronze_job_slot GROUP BY ALL)
    UNION ALL SELECT 'bronze_transaction', transaction_sfid, n
    FROM (SELECT *, count() AS n FROM bronze_transaction GROUP BY ALL)
    UNION ALL SELECT 'bronze_case', case_sfid, n
    FROM (SELECT *, count() AS n FROM bronze_case GROUP BY ALL)
    UNION ALL SELECT 'bronze_order_review', review_sfid, n
    FROM (SELECT *, count() AS n FROM bronze_order_review GROUP BY ALL)
    UNION ALL SELECT 'bronze_market', market_code, n
    FROM (SELECT *, count() AS n FROM bronze_market GROUP BY ALL)
    UNION ALL SELECT 'bronze_account', account_sfid, n
    FROM (SELECT *, count() AS n FROM bronze_account GROUP BY ALL)
),
listed AS (
    SELECT 'bronze_' || unnest([
        'order', 'order_product', 'order_product_location', 'location', 'product', 'job_slot',
        'transaction', 'case', 'order_review', 'market', 'account'
    ]) AS table_name
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS rows_read,
       coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS rows_rejected,
       coalesce(sum(n - 1) FILTER (id IS NOT NULL), 0)::BIGINT AS rows_repeated,
       count(id) AS rows_written
FROM listed LEFT JOIN copies USING (table_name)
GROUP BY ALL
