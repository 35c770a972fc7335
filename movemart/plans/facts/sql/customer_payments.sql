-- Processed transactions whose description does not contain "tip", repeats included.
SELECT * FROM bronze_transaction
WHERE processed_ts IS NOT NULL AND NOT regexp_matches(description, '[Tt][Ii][Pp]')
