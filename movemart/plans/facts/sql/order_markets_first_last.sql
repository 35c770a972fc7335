SELECT confirmation_number,
       any_value(start_market_code ORDER BY start_ts NULLS LAST, start_market_code DESC) AS start_market_code,
       any_value(end_market_code ORDER BY end_ts DESC NULLS LAST, end_market_code DESC) AS end_market_code
FROM $matched_lines
WHERE confirmation_number IS NOT NULL
GROUP BY ALL
