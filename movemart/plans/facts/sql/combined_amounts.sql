-- Exact revenue by both rules.
SELECT confirmation_number, bool_or(standard) AS standard, coalesce(sum(amount), 0) AS amount
FROM (
    SELECT confirmation_number, amount, true AS standard FROM $standard_amounts
    UNION ALL
    SELECT confirmation_number, amount, false FROM $legacy_amounts
)
GROUP BY ALL
