SELECT DISTINCT * REPLACE (amount::DOUBLE AS amount), date_trunc('month', processed_ts)::DATE AS processed_month
FROM bronze_transaction
WHERE amount IS NOT NULL AND (order_uuid IS NOT NULL OR job_slot_sfid IS NOT NULL)
