WITH survivors AS $order_upsert,
deleted AS (SELECT order_sfid FROM $usable_changes EXCEPT SELECT order_sfid FROM survivors),
former AS (
    SELECT order_code, confirmation_number
    FROM (SELECT * FROM bronze_order UNION ALL BY NAME SELECT * FROM bronze_order_change)
    WHERE order_sfid IN (FROM deleted)
),
codes AS (SELECT order_code FROM former EXCEPT SELECT order_code FROM survivors),
numbers AS (
    SELECT confirmation_number FROM former EXCEPT SELECT confirmation_number FROM survivors
),
lines AS (SELECT order_product_sfid FROM bronze_order_product WHERE order_sfid IN (FROM deleted)),
slots AS (SELECT job_slot_sfid FROM bronze_job_slot WHERE order_product_sfid IN (FROM lines)),
tallies (table_name, rows_read, rows_purged) AS (
    SELECT 'bronze_order', count(*), count(*) FILTER (order_sfid IN (FROM deleted))
    FROM bronze_order
    UNION ALL
    SELECT 'bronze_order_change', count(*),
        count(*) FILTER (order_sfid IN (FROM deleted) AND change_op IS DISTINCT FROM 'DELETE')
    FROM bronze_order_change
    UNION ALL
    SELECT 'bronze_order_product', count(*), count(*) FILTER (order_sfid IN (FROM deleted))
    FROM bronze_order_product
    UNION ALL
    SELECT 'bronze_order_product_location', count(*),
        count(*) FILTER (order_product_sfid IN (FROM lines))
    FROM bronze_order_product_location
    UNION ALL
    SELECT 'bronze_job_slot', count(*), count(*) FILTER (order_product_sfid IN (FROM lines))
    FROM bronze_job_slot
    UNION ALL
    SELECT 'bronze_transaction', count(*),
        count(*) FILTER (job_slot_sfid IN (FROM slots) OR order_uuid IN (FROM codes))
    FROM bronze_transaction
    UNION ALL
    SELECT 'bronze_case', count(*), count(*) FILTER (order_sfid IN (FROM deleted))
    FROM bronze_case
    UNION ALL
    SELECT 'bronze_order_review', count(*), count(*) FILTER (order_code IN (FROM numbers))
    FROM bronze_order_review
)
SELECT *, rows_read - rows_purged AS rows_kept FROM tallies
