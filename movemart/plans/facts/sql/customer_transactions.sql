SELECT confirmation_number, sum(amount)::DOUBLE AS total_amount,
       (sum(amount) FILTER (deposit))::DOUBLE AS deposit_amount,
       (sum(amount) FILTER (refund))::DOUBLE AS refund_amount,
       count(amount) FILTER (refund) AS number_of_refunds,
       (sum(amount) FILTER (NOT refund))::DOUBLE AS total_amount_without_refunds,
       min(processed_ts) FILTER (deposit) AS deposit_ts
FROM (SELECT *, description = 'Deposit' AS deposit, description = 'Refund' AS refund FROM $customer_payments)
JOIN bronze_order ON order_uuid = order_code
GROUP BY ALL
