WITH judged AS (
    SELECT DISTINCT order_product_sfid, concat_ws(',',
        if(order_sfid IN (SELECT order_sfid FROM bronze_order), NULL, 'unknown_order'),
        if(product_code IN (SELECT product_code FROM bronze_product), NULL, 'unknown_product'),
        if(unitprice IS NULL, 'no_price', NULL),
        if(pricing_strategy_code IN ('FIXED', 'HOURLY'), NULL, 'unknown_strategy'),
        if(end_ts < start_ts, 'ends_before_start', NULL),
        if(least(workers, estimated_duration, billable_duration) < 0, 'negative_quantity', NULL)
    ) AS faults
    FROM bronze_order_product
)
SELECT order_product_sfid, faults = '' AS accepted, nullif(faults, '') AS reasons FROM judged
