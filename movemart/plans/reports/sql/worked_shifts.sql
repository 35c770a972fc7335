-- The distinct slots that clocked at least a minute.
SELECT DISTINCT *, date_diff('minute', clock_in_ts, clock_out_ts) AS shift_minutes
FROM bronze_job_slot
WHERE shift_minutes > 0
