SELECT if(standard, confirmation_number, NULL) AS confirmation_number,
       sum(amount)::DOUBLE AS executed_revenue
FROM $combined_amounts
GROUP BY ALL
