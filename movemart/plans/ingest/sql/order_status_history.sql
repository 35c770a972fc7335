WITH versions AS (
    SELECT DISTINCT ON (order_sfid, system_updated_ts) order_sfid, system_updated_ts AS valid_from,
           if(change_op = 'DELETE', 'DELETED', order_status) AS status
    FROM (SELECT * FROM bronze_order UNION ALL BY NAME SELECT * FROM $usable_changes)
    WHERE system_updated_ts IS NOT NULL AND order_sfid IS NOT NULL
    ORDER BY change_id DESC NULLS LAST
),
starts AS (
    SELECT * FROM versions
    WINDOW history AS (PARTITION BY order_sfid ORDER BY valid_from)
    QUALIFY row_number() OVER history = 1 OR lag(status) OVER history IS DISTINCT FROM status
)
SELECT order_sfid, valid_from,
       lead(valid_from) OVER (PARTITION BY order_sfid ORDER BY valid_from) AS valid_to,
       status AS order_status, valid_to IS NULL AS is_current
FROM starts
