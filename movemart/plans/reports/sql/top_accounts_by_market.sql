WITH earned AS (
    SELECT * FROM (
        SELECT DISTINCT confirmation_number, account_sfid, start_market_code,
               executed_revenue::DECIMAL(38, 4) AS amount
        FROM $order_mart
    )
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT start_market_code,
       row_number() OVER (PARTITION BY start_market_code ORDER BY sum(amount) DESC, account_sfid) AS revenue_rank,
       account_sfid, count() AS orders, sum(amount)::DOUBLE AS executed_revenue
FROM earned
GROUP BY start_market_code, account_sfid
QUALIFY revenue_rank <= 10
