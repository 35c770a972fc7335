-- The distinct log entries that can be applied.
SELECT DISTINCT * FROM bronze_order_change
WHERE change_op IN ('INSERT', 'UPDATE', 'DELETE')
  AND order_sfid IS NOT NULL AND system_updated_ts IS NOT NULL
