WITH leads AS (SELECT DISTINCT ON (order_product_sfid) * FROM $job_slot_times ORDER BY rn)
SELECT confirmation_number, min(leads.clock_in_ts) AS actual_start_time_ts,
       max(leads.clock_out_ts) AS actual_end_time_ts
FROM leads
WHERE job_slot_status <> 'Cancelled'
GROUP BY ALL
