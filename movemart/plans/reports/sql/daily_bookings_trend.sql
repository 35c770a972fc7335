WITH booking AS (
    SELECT order_sfid, header.created_ts::DATE AS booked_on, max(start_market_code) AS start_market_code
    FROM bronze_order AS header JOIN bronze_order_product AS line USING (order_sfid)
    WHERE header.created_ts IS NOT NULL AND line.start_market_code IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT start_market_code,
           unnest(generate_series(min(booked_on), max(booked_on), INTERVAL 1 DAY))::DATE AS booking_date
    FROM booking
    GROUP BY start_market_code
)
SELECT start_market_code, booking_date, count() FILTER (booked_on = booking_date) AS orders,
       count() FILTER (booking_date - booked_on BETWEEN 0 AND 6) AS orders_7d,
       count() FILTER (booking_date - booked_on BETWEEN 0 AND 27) AS orders_28d
FROM calendar JOIN booking USING (start_market_code)
GROUP BY ALL
