WITH shift AS (SELECT DISTINCT * FROM bronze_job_slot WHERE clock_out_ts > clock_in_ts)
SELECT worker_sfid, a.job_slot_sfid AS first_slot_sfid, b.job_slot_sfid AS second_slot_sfid,
       date_sub('microsecond', b.clock_in_ts, least(a.clock_out_ts, b.clock_out_ts)) / 1e6 AS overlap_seconds
FROM shift AS a JOIN shift AS b USING (worker_sfid)
WHERE (a.clock_in_ts, a.job_slot_sfid) < (b.clock_in_ts, b.job_slot_sfid) AND b.clock_in_ts < a.clock_out_ts
