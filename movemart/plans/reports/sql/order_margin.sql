WITH parts AS (
    SELECT confirmation_number, amount AS earned,
           (SELECT -coalesce(sum(unitprice), 0)
            FROM bronze_order_product JOIN bronze_order AS header USING (order_sfid)
            WHERE header.confirmation_number = done.confirmation_number AND order_product_status <> 'REMOVED'
              AND product_code IN ('PROMOCODE', 'APPEASEMENT', 'SETTLEMENT')) AS credited,
           (SELECT coalesce(sum(payout.amount), 0) FROM $worker_payouts AS payout
            WHERE payout.confirmation_number = done.confirmation_number) AS paid
    FROM $combined_amounts AS done
    WHERE standard AND confirmation_number IS NOT NULL
)
SELECT confirmation_number, earned::DOUBLE AS executed_revenue, credited::DOUBLE AS credits,
       paid::DOUBLE AS worker_pay, (earned - credited - paid)::DOUBLE AS margin,
       margin / nullif(executed_revenue, 0) AS margin_rate
FROM parts
