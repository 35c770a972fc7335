SELECT * EXCLUDE (total_amount_without_refunds) FROM $customer_transactions
WHERE confirmation_number IS NOT NULL
