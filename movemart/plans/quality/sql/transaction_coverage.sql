WITH traced AS (
    SELECT DISTINCT *,
           order_uuid IN (SELECT order_code FROM bronze_order) AS has_order,
           transaction_sfid IN (SELECT transaction_sfid FROM $customer_payments) AS counted,
           job_slot_sfid IN (
               SELECT job_slot_sfid FROM bronze_job_slot
               JOIN bronze_order_product USING (order_product_sfid)
               JOIN bronze_order USING (order_sfid)
           ) AS for_worker
    FROM bronze_transaction
)
SELECT date_trunc('month', processed_ts)::DATE AS processed_month,
       CASE WHEN processed_ts IS NULL THEN 'unprocessed'
            WHEN has_order AND counted THEN if(for_worker, 'both', 'customer')
            WHEN for_worker THEN 'worker'
            ELSE if(has_order, 'excluded_description', 'unmatched') END AS coverage,
       count() AS transactions, coalesce(sum(amount), 0)::DOUBLE AS amount
FROM traced
GROUP BY ALL
