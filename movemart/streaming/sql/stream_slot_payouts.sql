SELECT DISTINCT shift.job_slot_sfid, clock_out_ts, transaction_sfid, amount::DOUBLE AS amount, processed_ts
FROM bronze_job_slot AS shift
LEFT JOIN bronze_transaction AS payout
    ON payout.job_slot_sfid = shift.job_slot_sfid
    AND processed_ts BETWEEN clock_out_ts AND clock_out_ts + INTERVAL 168 HOUR
WHERE job_slot_status = 'Assigned' AND clock_out_ts IS NOT NULL
