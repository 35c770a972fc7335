SELECT confirmation_number,
       first(start_ts ORDER BY created_ts NULLS LAST) AS booked_start_time_at_booking,
       first(end_ts ORDER BY created_ts NULLS LAST) AS booked_end_time_at_booking,
       last(start_ts ORDER BY created_ts NULLS LAST) AS booked_start_time_at_move_start,
       last(end_ts ORDER BY created_ts NULLS LAST) AS booked_end_time_at_move_start
FROM $order_times_info
GROUP BY ALL
