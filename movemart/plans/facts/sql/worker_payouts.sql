-- Every path from a processed transaction through a slot and a line to an order.
SELECT confirmation_number, order_sfid, amount
FROM bronze_transaction
JOIN bronze_job_slot USING (job_slot_sfid)
JOIN bronze_order_product USING (order_product_sfid)
JOIN bronze_order USING (order_sfid)
WHERE processed_ts IS NOT NULL
