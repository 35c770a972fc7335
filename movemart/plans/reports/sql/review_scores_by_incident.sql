WITH booking AS (
    SELECT confirmation_number, date_trunc('month', min(created_ts))::DATE AS booking_month,
           bool_or(order_sfid IN (SELECT order_sfid FROM $damage_claims)) IS TRUE AS had_damage,
           bool_or(order_sfid IN (SELECT order_sfid FROM $appeasement_info)) IS TRUE AS had_appeasement
    FROM bronze_order
    GROUP BY confirmation_number
)
SELECT booking_month, had_damage, had_appeasement, count() AS reviews,
       count() FILTER (rating = 1) AS stars_1, count() FILTER (rating = 2) AS stars_2,
       count() FILTER (rating = 3) AS stars_3, count() FILTER (rating = 4) AS stars_4,
       count() FILTER (rating = 5) AS stars_5, avg(rating) AS mean_rating
FROM (SELECT DISTINCT * FROM bronze_order_review) JOIN booking ON order_code = confirmation_number
WHERE rating BETWEEN 1 AND 5
GROUP BY ALL
