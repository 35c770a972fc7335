WITH placed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, created_ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM (SELECT DISTINCT * FROM bronze_order_product)
    WHERE created_ts IS NOT NULL AND start_market_code IS NOT NULL
)
SELECT start_market_code, window_start, window_start + INTERVAL 24 HOUR AS window_end,
       count() AS line_count, coalesce(sum(workers), 0)::BIGINT AS workers_booked
FROM placed
GROUP BY ALL
