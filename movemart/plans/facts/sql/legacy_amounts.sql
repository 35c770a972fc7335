-- Exact revenue by the legacy rule.
SELECT confirmation_number,
       sum(unitprice * if(fixed, 1, billable_duration))
           FILTER (billable AND (fixed OR pricing_strategy_code = 'HOURLY')) AS amount,
       sum(unitprice) FILTER (billable AND fixed AND live AND sellable) AS also_standard
FROM $legacy_lines
GROUP BY ALL
HAVING bool_or(billable) AND NOT bool_or(quoted)
