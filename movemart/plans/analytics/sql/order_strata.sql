-- The strata from which order_audit_sample draws.
SELECT order_status, affiliated_partner_sfid IS NOT NULL AS has_partner, list(DISTINCT order_sfid) AS orders
FROM bronze_order
GROUP BY ALL
