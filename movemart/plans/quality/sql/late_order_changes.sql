WITH edit AS (
    SELECT DISTINCT *, date_sub('microsecond', system_updated_ts, received_ts) / 1e6 AS seconds_late
    FROM bronze_order_change
    WHERE order_sfid IS NOT NULL AND system_updated_ts IS NOT NULL
)
SELECT received_ts::DATE AS received_date, count() AS changes,
       count() FILTER (EXISTS (
           SELECT 1 FROM edit AS newer
           WHERE newer.order_sfid = edit.order_sfid AND newer.system_updated_ts > edit.system_updated_ts
             AND newer.received_ts < edit.received_ts
       )) AS overtaken_changes,
       count() FILTER (seconds_late > 3600) AS changes_over_hour, max(seconds_late) AS max_lag_seconds
FROM edit
GROUP BY received_date
