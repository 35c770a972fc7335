WITH edit AS (
    SELECT order_sfid, created_ts, count(DISTINCT order_product_sfid) AS written,
           created_ts - lag(created_ts) OVER (PARTITION BY order_sfid ORDER BY created_ts) AS pause
    FROM bronze_order_product
    WHERE order_sfid IS NOT NULL AND created_ts IS NOT NULL
    GROUP BY order_sfid, created_ts
),
numbered AS (
    SELECT *, count() FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY order_sfid ORDER BY created_ts) AS sitting
    FROM edit
)
SELECT order_sfid, min(created_ts) AS session_start, max(created_ts) AS session_end,
       sum(written)::BIGINT AS line_count, count() AS edits
FROM numbered
GROUP BY order_sfid, sitting
