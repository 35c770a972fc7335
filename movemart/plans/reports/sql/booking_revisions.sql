WITH versions AS (
    SELECT confirmation_number, created_ts, sum(worth) AS worth, min(start_ts) AS start_ts
    FROM $matched_lines
    WHERE sellable AND NOT quoted AND confirmation_number IS NOT NULL AND created_ts IS NOT NULL
    GROUP BY ALL
)
SELECT confirmation_number, row_number() OVER edits AS revision, created_ts, worth::DOUBLE AS booked_revenue,
       (worth - lag(worth IGNORE NULLS) OVER edits)::DOUBLE AS revenue_change, start_ts,
       date_diff('minute', lag(start_ts IGNORE NULLS) OVER edits, start_ts) AS start_shift_minutes
FROM versions
WINDOW edits AS (PARTITION BY confirmation_number ORDER BY created_ts)
