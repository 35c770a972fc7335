-- The mart without its load time. The including statement supplies listed_orders, chosen_markets,
-- chosen_revenue, chosen_packages and chosen_damages.
WITH facts AS (
    SELECT *, starts_with(confirmation_number, 'ord') AND length(confirmation_number) >= 4 AS withheld
    FROM chosen_markets
    NATURAL JOIN $booked_revenue
    NATURAL JOIN $order_times
    NATURAL LEFT JOIN chosen_revenue
    NATURAL LEFT JOIN chosen_packages AS sold (confirmation_number, package_code, package_name)
    NATURAL LEFT JOIN $booked_pros
    NATURAL LEFT JOIN $actual_pros
    NATURAL LEFT JOIN $order_actual_times
    NATURAL LEFT JOIN $customer_transactions
    NATURAL LEFT JOIN $pro_transactions
    NATURAL LEFT JOIN $promo_amount
    NATURAL LEFT JOIN $order_reviews
    NATURAL LEFT JOIN bronze_market AS origin (start_market_code, start_market_name)
    NATURAL LEFT JOIN bronze_market AS destination (end_market_code, end_market_name)
)
SELECT * EXCLUDE (withheld, total_amount_without_refunds)
         REPLACE (
             if(withheld, NULL, booked_revenue_at_booking) AS booked_revenue_at_booking,
             if(withheld, NULL, booked_revenue_at_move_start) AS booked_revenue_at_move_start
         )
         RENAME (
             long_distance AS is_longdistance,
             total_amount AS payment_amount,
             refund_amount AS total_discount_ammount,
             number_of_refunds AS number_of_discounts,
             damage_claims AS number_of_damage_claims,
             system_updated_ts AS modified_at_ts
         ),
       'USD' AS currency, 'USD' AS payment_currency
FROM listed_orders
NATURAL JOIN facts
NATURAL LEFT JOIN chosen_damages
NATURAL LEFT JOIN $appeasement_info
NATURAL LEFT JOIN bronze_account AS partner (affiliated_partner_sfid, affiliated_partner_name)
