-- The lists whose quantiles approx_shift_quantiles estimates.
SELECT product_code, start_market_code, list(shift_minutes ORDER BY shift_minutes) AS minutes
FROM $worked_shifts
JOIN (SELECT DISTINCT * FROM bronze_order_product) USING (order_product_sfid)
GROUP BY ALL
