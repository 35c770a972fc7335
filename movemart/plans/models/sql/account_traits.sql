-- The three figures by which account_segments clusters the accounts.
SELECT account_sfid, count(DISTINCT order_sfid) AS orders, greatest(sum(amount), 0)::DOUBLE AS paid,
       max(max(created_ts)::DATE) OVER () - max(created_ts)::DATE AS recency_days
FROM (SELECT DISTINCT * FROM bronze_order)
LEFT JOIN (SELECT DISTINCT * FROM bronze_transaction WHERE processed_ts IS NOT NULL) ON order_uuid = order_code
WHERE account_sfid IS NOT NULL AND created_ts IS NOT NULL
GROUP BY account_sfid
