WITH dated AS (
    SELECT *, date_trunc('month', created_ts)::DATE AS order_month,
           row_number() OVER (PARTITION BY order_month, confirmation_number) = 1 AS counts
    FROM $order_mart
)
SELECT order_month, count() AS mart_rows, count(DISTINCT order_sfid) AS orders,
       (sum(executed_revenue::DECIMAL(38, 4)) FILTER (counts))::DOUBLE AS executed_revenue,
       (sum(payment_amount::DECIMAL(38, 4)) FILTER (counts))::DOUBLE AS payment_amount
FROM dated
GROUP BY ALL
