WITH quarters AS (
    SELECT affiliated_partner_sfid, date_trunc('quarter', created_ts)::DATE AS order_quarter,
           count(DISTINCT order_sfid) AS orders,
           count(DISTINCT order_sfid) FILTER (order_status = 'CANCELLED') AS cancelled_orders,
           coalesce(sum(amount), 0) AS paid
    FROM (SELECT DISTINCT * FROM bronze_order)
    LEFT JOIN (SELECT DISTINCT * FROM $customer_payments) ON order_uuid = order_code
    WHERE affiliated_partner_sfid IS NOT NULL AND created_ts IS NOT NULL
    GROUP BY ALL
)
SELECT affiliated_partner_sfid, order_quarter,
       (SELECT min(name) FROM bronze_account WHERE account_sfid = affiliated_partner_sfid) AS partner_name,
       orders, cancelled_orders, paid::DOUBLE AS payments,
       rank() OVER (PARTITION BY order_quarter ORDER BY paid DESC) AS payment_rank,
       orders / sum(orders) OVER (PARTITION BY order_quarter) AS order_share
FROM quarters
