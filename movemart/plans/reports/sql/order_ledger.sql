WITH entries AS (
    SELECT transaction_sfid, order_uuid, row_number() OVER so_far AS entry_number, processed_ts,
           entry.amount::DOUBLE AS amount, (sum(coalesce(entry.amount, 0)) OVER so_far)::DOUBLE AS balance
    FROM (SELECT DISTINCT * FROM bronze_transaction) AS entry
    WHERE order_uuid IS NOT NULL AND processed_ts IS NOT NULL
    WINDOW so_far AS (PARTITION BY order_uuid ORDER BY processed_ts, transaction_sfid)
)
SELECT *, max(balance) OVER (PARTITION BY order_uuid ORDER BY entry_number) AS peak_balance FROM entries
