WITH trip AS (
    SELECT DISTINCT * FROM bronze_order_product
    WHERE product_code = 'TRANSIT' AND order_product_status NOT IN ('REMOVED', 'CANCELLED')
      AND start_market_code <> end_market_code
),
lane AS (
    SELECT start_market_code, end_market_code, count() AS trips,
           sum(billable_duration)::DOUBLE / count(billable_duration) AS mean_billable_hours
    FROM trip
    GROUP BY ALL
)
SELECT lane.start_market_code, lane.end_market_code,
       (SELECT min(name) FROM bronze_market WHERE market_code = lane.start_market_code) AS start_market_name,
       (SELECT min(name) FROM bronze_market WHERE market_code = lane.end_market_code) AS end_market_name,
       lane.trips, coalesce(back.trips, 0) AS return_trips,
       (lane.trips - return_trips) / (lane.trips + return_trips) AS imbalance, lane.mean_billable_hours
FROM lane
LEFT JOIN lane AS back
    ON back.start_market_code = lane.end_market_code AND back.end_market_code = lane.start_market_code
