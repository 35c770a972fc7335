SELECT confirmation_number, sum(amount)::DOUBLE AS pro_payment_total FROM $worker_payouts GROUP BY ALL
