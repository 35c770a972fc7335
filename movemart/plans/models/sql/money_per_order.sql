-- The four amounts on which transaction_anomalies scores each order.
WITH payment AS (SELECT DISTINCT * FROM $customer_payments),
line AS (SELECT DISTINCT * FROM bronze_order_product),
payout AS (
    SELECT DISTINCT transaction_sfid, order_sfid, amount
    FROM bronze_transaction JOIN bronze_job_slot USING (job_slot_sfid) JOIN line USING (order_product_sfid)
    WHERE processed_ts IS NOT NULL
)
SELECT DISTINCT order_sfid, order_status,
       (SELECT coalesce(sum(amount), 0) FROM payment
        WHERE order_uuid = order_code AND description <> 'Refund')::DOUBLE AS charged,
       (SELECT -coalesce(sum(amount), 0) FROM payment
        WHERE order_uuid = order_code AND description = 'Refund')::DOUBLE AS refunded,
       (SELECT -coalesce(sum(unitprice), 0) FROM line
        WHERE line.order_sfid = header.order_sfid AND order_product_status <> 'REMOVED'
          AND product_code IN ('PROMOCODE', 'APPEASEMENT', 'SETTLEMENT'))::DOUBLE AS credited,
       (SELECT coalesce(sum(amount), 0) FROM payout
        WHERE payout.order_sfid = header.order_sfid)::DOUBLE AS worker_pay
FROM bronze_order AS header
