SELECT confirmation_number, max(COLUMNS('_market_code'))
FROM $matched_lines
WHERE confirmation_number IS NOT NULL
GROUP BY ALL
