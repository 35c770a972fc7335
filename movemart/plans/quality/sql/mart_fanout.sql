SELECT confirmation_number, count() AS mart_rows,
       (SELECT count() FROM bronze_order AS o WHERE o.confirmation_number = mart.confirmation_number) AS order_rows,
       (SELECT count() FROM $package AS p WHERE p.confirmation_number = mart.confirmation_number) AS package_rows,
       (max(executed_revenue)::DECIMAL(28, 4) * (count() - 1))::DOUBLE AS overstated_revenue
FROM $order_mart AS mart
GROUP BY confirmation_number
HAVING count() > 1
