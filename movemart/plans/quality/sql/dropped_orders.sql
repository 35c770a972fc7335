WITH line AS $matched_lines
SELECT DISTINCT order_sfid, confirmation_number, order_status, CASE
    WHEN confirmation_number IS NULL THEN 'no_confirmation_number'
    WHEN (confirmation_number IN (SELECT confirmation_number FROM line)) IS NOT TRUE THEN 'no_lines'
    WHEN (confirmation_number IN (SELECT confirmation_number FROM line WHERE sellable AND NOT quoted))
        IS NOT TRUE THEN 'no_booked_line'
    WHEN (confirmation_number IN (SELECT confirmation_number FROM line WHERE sellable AND start_ts IS NOT NULL))
        IS NOT TRUE THEN 'no_timed_line'
END AS reason
FROM bronze_order
WHERE confirmation_number IS NULL OR confirmation_number NOT IN (SELECT confirmation_number FROM $order_mart)
