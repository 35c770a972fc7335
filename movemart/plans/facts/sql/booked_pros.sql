SELECT confirmation_number, sum(workers)::BIGINT AS number_of_pros_booked,
       (sum(workers) FILTER (NOT on_truck))::BIGINT AS number_of_labor_pros_booked,
       (sum(workers) FILTER (on_truck))::BIGINT AS number_of_driver_pros_booked
FROM (SELECT *, product_code = 'TRANSIT' AS on_truck FROM bronze_order_product)
JOIN bronze_order USING (order_sfid)
GROUP BY ALL
