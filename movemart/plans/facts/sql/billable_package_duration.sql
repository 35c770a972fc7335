SELECT confirmation_number, max(billable_duration)::DOUBLE AS billable_duration_calc
FROM $matched_lines
WHERE completed AND live AND quoted
GROUP BY ALL
