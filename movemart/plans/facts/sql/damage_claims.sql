-- Damage claims that are known not to be deleted, repeats included.
SELECT case_sfid, order_sfid FROM bronze_case
WHERE claim_type = 'Damage' AND NOT is_deleted AND order_sfid IS NOT NULL
