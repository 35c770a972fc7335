WITH payout AS (SELECT DISTINCT * FROM bronze_transaction WHERE processed_ts IS NOT NULL),
paid_shift AS (
    SELECT *, (SELECT sum(coalesce(amount, 0)) FROM payout WHERE payout.job_slot_sfid = shift.job_slot_sfid) AS paid
    FROM $worked_shifts AS shift
    WHERE worker_sfid IS NOT NULL
)
SELECT worker_sfid, date_trunc('week', clock_in_ts)::DATE AS week_start, count() AS shifts,
       sum(shift_minutes)::BIGINT AS minutes_worked, coalesce(sum(paid), 0)::DOUBLE AS pay,
       count() - count(paid) AS unpaid_shifts,
       (coalesce(sum(paid), 0) * 60)::DOUBLE / minutes_worked AS hourly_rate
FROM paid_shift
GROUP BY worker_sfid, week_start
