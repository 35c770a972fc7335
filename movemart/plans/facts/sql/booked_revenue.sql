SELECT confirmation_number,
       first(booked_revenue ORDER BY created_ts NULLS LAST) AS booked_revenue_at_booking,
       last(booked_revenue ORDER BY created_ts NULLS LAST) AS booked_revenue_at_move_start
FROM $booked_revenue_info
GROUP BY ALL
