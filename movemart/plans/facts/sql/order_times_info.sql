SELECT confirmation_number, created_ts, min(start_ts) AS start_ts, max(end_ts) AS end_ts,
       rank() OVER (versions ORDER BY created_ts NULLS LAST) AS created_start_rn,
       rank() OVER (versions ORDER BY created_ts DESC NULLS FIRST) AS created_end_rn
FROM $matched_lines AS line
WHERE sellable AND line.start_ts IS NOT NULL
GROUP BY confirmation_number, created_ts
WINDOW versions AS (PARTITION BY confirmation_number)
