SELECT confirmation_number, count() AS number_of_pros_actual,
       count() FILTER (on_truck) AS number_of_driver_pros_actual,
       count() FILTER (NOT on_truck) AS number_of_labor_pros_actual,
       sum(minutes_worked)::BIGINT AS total_minutes_worked,
       (sum(minutes_worked) FILTER (on_truck))::BIGINT AS transit_minutes_worked
FROM (SELECT *, product_code = 'TRANSIT' AS on_truck FROM $job_slot_times WHERE minutes_worked > 0)
GROUP BY ALL
