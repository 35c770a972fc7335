WITH numbers AS (
    SELECT DISTINCT confirmation_number, start_market_code,
           date_trunc('month', booked_start_time_at_move_start)::DATE AS move_month,
           booked_revenue_at_booking, executed_revenue, payment_amount, pro_payment_total
    FROM $order_mart
)
SELECT CASE WHEN grouping(start_market_code) = 1 THEN 'total'
            WHEN grouping(move_month) = 1 THEN 'market'
            ELSE 'market_month' END AS rollup_level,
       start_market_code, move_month, count() AS orders,
       sum(ifnull(COLUMNS('revenue|payment'), 0)::DECIMAL(38, 4))::DOUBLE
FROM numbers
GROUP BY ROLLUP (start_market_code, move_month)
HAVING count() > 0
