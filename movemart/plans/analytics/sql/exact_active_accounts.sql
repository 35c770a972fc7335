-- The counts that approx_active_accounts estimates.
SELECT ['market_month', 'market', 'month', 'total'][grouping(start_market_code, move_month) + 1] AS rollup_level,
       start_market_code, move_month, count(DISTINCT account_sfid) AS accounts
FROM (
    SELECT start_market_code, date_trunc('month', start_ts)::DATE AS move_month, account_sfid
    FROM bronze_order_product JOIN bronze_order USING (order_sfid)
)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY CUBE (start_market_code, move_month)
HAVING count() > 0
