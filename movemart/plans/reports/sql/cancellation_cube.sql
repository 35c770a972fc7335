WITH labelled AS (
    SELECT DISTINCT order_sfid, order_status,
           coalesce(strftime(created_ts, '%Y-%m'), 'unknown') AS booked,
           if(affiliated_partner_sfid IS NULL, 'direct', 'partner') AS sold,
           coalesce(long_distance::VARCHAR, 'unknown') AS far,
           coalesce(is_guaranteed::VARCHAR, 'unknown') AS assured
    FROM bronze_order
)
SELECT coalesce(booked, 'all') AS booking_month, coalesce(sold, 'all') AS channel,
       coalesce(far, 'all') AS long_distance, coalesce(assured, 'all') AS is_guaranteed,
       count() AS orders, count() FILTER (order_status = 'CANCELLED') AS cancelled_orders,
       cancelled_orders / orders AS cancellation_rate
FROM labelled
GROUP BY CUBE (booked, sold, far, assured)
HAVING count() > 0
