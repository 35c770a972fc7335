WITH owed AS (
    SELECT confirmation_number, amount + coalesce(promo_amount::DECIMAL(38, 2), 0) AS due
    FROM $combined_amounts LEFT JOIN $promo_amount USING (confirmation_number)
    WHERE standard
),
collected AS (
    SELECT confirmation_number, coalesce(total_amount_without_refunds::DECIMAL(38, 2), 0) AS charged
    FROM $customer_transactions
)
SELECT confirmation_number, due::DOUBLE AS amount_due, charged::DOUBLE AS amount_charged,
       gap::DOUBLE AS difference,
       CASE WHEN due IS NULL THEN 'no_revenue'
            WHEN charged IS NULL THEN 'no_payment'
            WHEN abs(gap) < 0.01 THEN 'settled'
            ELSE if(gap < 0, 'underpaid', 'overpaid') END AS outcome
FROM (
    SELECT *, coalesce(charged, 0) - coalesce(due, 0) AS gap
    FROM owed FULL JOIN collected USING (confirmation_number)
)
WHERE confirmation_number IS NOT NULL
