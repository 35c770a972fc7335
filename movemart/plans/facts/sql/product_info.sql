WITH stops AS (
    SELECT line.*, header.confirmation_number,
           row_number() OVER (PARTITION BY line.order_product_sfid) AS nth
    FROM bronze_order_product AS line
    JOIN bronze_order AS header USING (order_sfid)
    LEFT JOIN bronze_order_product_location USING (order_product_sfid)
    LEFT JOIN bronze_location USING (location_sfid)
)
SELECT confirmation_number, product_code, start_market_code, end_market_code, start_ts, end_ts,
       row_number() OVER by_start AS start_rn, row_number() OVER by_end AS end_rn
FROM stops
WINDOW by_start AS (PARTITION BY confirmation_number ORDER BY start_ts NULLS LAST, order_product_sfid, nth),
       by_end AS (PARTITION BY confirmation_number ORDER BY end_ts DESC NULLS FIRST, order_product_sfid, nth)
