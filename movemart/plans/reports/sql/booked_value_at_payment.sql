WITH payment AS (
    SELECT DISTINCT transaction_sfid, confirmation_number, processed_ts, amount::DOUBLE AS amount
    FROM $customer_payments JOIN bronze_order ON order_uuid = order_code
    WHERE confirmation_number IS NOT NULL
)
SELECT payment.*, edit.created_ts AS revision_ts, edit.booked_revenue
FROM payment
ASOF LEFT JOIN $booking_revisions AS edit
    ON payment.confirmation_number = edit.confirmation_number AND payment.processed_ts >= edit.created_ts
