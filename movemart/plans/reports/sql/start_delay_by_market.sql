WITH delays AS (
    SELECT line.order_product_sfid, start_market_code, date_trunc('month', start_ts)::DATE AS start_month,
           min(date_diff('minute', start_ts, clock_in_ts)) AS delay
    FROM bronze_order_product AS line JOIN bronze_job_slot USING (order_product_uuid)
    WHERE job_slot_status = 'Assigned' AND start_ts IS NOT NULL AND clock_in_ts IS NOT NULL
    GROUP BY ALL
)
SELECT start_market_code, start_month, count() AS line_count, count() FILTER (delay > 15) AS late_lines,
       avg(delay) AS mean_delay,
       list(delay ORDER BY delay)[(count() + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(count() * 9 + 9) // 10] AS p90_delay
FROM delays
GROUP BY ALL
