SELECT line.order_product_sfid, confirmation_number, workers::BIGINT AS workers_booked,
       count(job_slot_sfid) AS workers_actual,
       (workers * estimated_duration::DECIMAL(28, 2) * 60)::DOUBLE AS minutes_planned,
       coalesce(sum(shift_minutes), 0)::BIGINT AS minutes_worked
FROM (SELECT DISTINCT * FROM bronze_order_product) AS line
JOIN (SELECT DISTINCT * FROM bronze_order) USING (order_sfid)
LEFT JOIN $worked_shifts AS shift
    ON shift.order_product_uuid = line.order_product_uuid
    AND job_slot_status IN ('Assigned', 'Unassigned', 'Cancelled')
WHERE workers > 0 AND order_product_status NOT IN ('REMOVED', 'CANCELLED') AND order_status = 'COMPLETED'
GROUP BY ALL
HAVING workers_actual <> workers_booked
