SELECT * FROM $booked_revenue WHERE confirmation_number IS NOT NULL
