SELECT confirmation_number, line.order_product_sfid, job_slot_sfid, row_number() OVER crew AS rn,
       clock_in_ts, clock_out_ts, product_code, job_slot_status,
       date_sub('minute', date_trunc('minute', clock_in_ts), date_trunc('minute', clock_out_ts))
           AS minutes_worked
FROM bronze_job_slot
JOIN bronze_order_product AS line USING (order_product_uuid)
JOIN bronze_order USING (order_sfid)
WHERE job_slot_status IN ('Assigned', 'Unassigned', 'Cancelled')
WINDOW crew AS (
    PARTITION BY line.order_product_sfid
    ORDER BY minimum_qualification_level DESC NULLS FIRST, job_slot_sfid
)
