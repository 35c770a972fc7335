SELECT DISTINCT ON (order_sfid) order_sfid, change_id, system_updated_ts, confirmation_number, order_status,
       change_op = 'DELETE' AS is_deleted, count() OVER (PARTITION BY order_sfid) AS changes
FROM $usable_changes
ORDER BY system_updated_ts DESC, change_id DESC
