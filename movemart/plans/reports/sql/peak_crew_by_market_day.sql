WITH line_days AS (
    SELECT *, unnest(range(date_trunc('day', start_ts)::TIMESTAMP, end_ts, INTERVAL 1 DAY)) AS midnight
    FROM (SELECT DISTINCT * FROM bronze_order_product)
    WHERE workers > 0 AND order_product_status NOT IN ('REMOVED', 'CANCELLED')
      AND start_market_code IS NOT NULL AND end_ts > start_ts
),
piece AS (
    SELECT start_market_code, midnight, workers, greatest(start_ts, midnight) AS from_ts,
           least(end_ts, midnight + INTERVAL 1 DAY) AS to_ts
    FROM line_days
),
needs AS (
    SELECT *, (
        SELECT sum(other.workers) FROM piece AS other
        WHERE other.start_market_code = piece.start_market_code AND other.midnight = piece.midnight
          AND other.from_ts <= piece.from_ts AND piece.from_ts < other.to_ts
    )::BIGINT AS need
    FROM piece
)
SELECT start_market_code, midnight::DATE AS work_date, max(need) AS peak_workers,
       first(from_ts ORDER BY need DESC, from_ts) AS peak_ts,
       sum(workers::HUGEINT * date_sub('microsecond', from_ts, to_ts)) / 1e6 / 3600 AS worker_hours
FROM needs
GROUP BY ALL
