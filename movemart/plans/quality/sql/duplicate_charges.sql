SELECT transaction_sfid, order_uuid, charge.amount::DOUBLE AS amount,
       lag(transaction_sfid) OVER alike AS previous_sfid,
       date_sub('microsecond', lag(processed_ts) OVER alike, processed_ts) / 1e6 AS gap_seconds
FROM (SELECT DISTINCT * FROM bronze_transaction) AS charge
WHERE order_uuid IS NOT NULL AND processed_ts IS NOT NULL AND job_slot_sfid IS NULL AND charge.amount > 0
WINDOW alike AS (PARTITION BY order_uuid, charge.amount, description ORDER BY processed_ts, transaction_sfid)
QUALIFY gap_seconds <= 600
