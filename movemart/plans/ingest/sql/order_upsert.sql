SELECT * EXCLUDE (change_id, change_op, received_ts)
FROM (
    SELECT DISTINCT ON (order_sfid) *
    FROM (SELECT * FROM bronze_order UNION ALL BY NAME SELECT * FROM $usable_changes)
    ORDER BY system_updated_ts DESC NULLS LAST, change_id DESC NULLS LAST
)
WHERE change_op IS DISTINCT FROM 'DELETE'
