SELECT confirmation_number, created_ts, sum(worth)::DOUBLE AS booked_revenue,
       rank() OVER (versions ORDER BY created_ts NULLS LAST) AS created_start_rn,
       rank() OVER (versions ORDER BY created_ts DESC NULLS FIRST) AS created_end_rn
FROM $matched_lines
WHERE sellable AND NOT quoted
GROUP BY confirmation_number, created_ts
WINDOW versions AS (PARTITION BY confirmation_number)
