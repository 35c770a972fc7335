WITH links (child_table, child_column, held, known) AS (
    SELECT 'bronze_order', 'affiliated_partner_sfid', list(affiliated_partner_sfid),
           (SELECT list(account_sfid) FROM bronze_account) FROM bronze_order
    UNION ALL SELECT 'bronze_order_product', 'order_sfid', list(order_sfid),
           (SELECT list(order_sfid) FROM bronze_order) FROM bronze_order_product
    UNION ALL SELECT 'bronze_order_product', 'product_code', list(product_code),
           (SELECT list(product_code) FROM bronze_product) FROM bronze_order_product
    UNION ALL SELECT 'bronze_order_product', 'start_market_code', list(start_market_code),
           (SELECT list(market_code) FROM bronze_market) FROM bronze_order_product
    UNION ALL SELECT 'bronze_order_product', 'end_market_code', list(end_market_code),
           (SELECT list(market_code) FROM bronze_market) FROM bronze_order_product
    UNION ALL SELECT 'bronze_order_product_location', 'order_product_sfid', list(order_product_sfid),
           (SELECT list(order_product_sfid) FROM bronze_order_product) FROM bronze_order_product_location
    UNION ALL SELECT 'bronze_order_product_location', 'location_sfid', list(location_sfid),
           (SELECT list(location_sfid) FROM bronze_location) FROM bronze_order_product_location
    UNION ALL SELECT 'bronze_job_slot', 'order_product_sfid', list(order_product_sfid),
           (SELECT list(order_product_sfid) FROM bronze_order_product) FROM bronze_job_slot
    UNION ALL SELECT 'bronze_job_slot', 'order_product_uuid', list(order_product_uuid),
           (SELECT list(order_product_uuid) FROM bronze_order_product) FROM bronze_job_slot
    UNION ALL SELECT 'bronze_transaction', 'order_uuid', list(order_uuid),
           (SELECT list(order_code) FROM bronze_order) FROM bronze_transaction
    UNION ALL SELECT 'bronze_transaction', 'job_slot_sfid', list(job_slot_sfid),
           (SELECT list(job_slot_sfid) FROM bronze_job_slot) FROM bronze_transaction
    UNION ALL SELECT 'bronze_case', 'order_sfid', list(order_sfid),
           (SELECT list(order_sfid) FROM bronze_order) FROM bronze_case
    UNION ALL SELECT 'bronze_order_review', 'order_code', list(order_code),
           (SELECT list(confirmation_number) FROM bronze_order) FROM bronze_order_review
),
orphans AS (
    SELECT child_table, child_column, count() AS orphan_rows, count(DISTINCT id) AS orphan_values
    FROM (SELECT child_table, child_column, unnest(held) AS id FROM links)
    ANTI JOIN (SELECT child_table, child_column, unnest(known) AS id FROM links)
        USING (child_table, child_column, id)
    WHERE id IS NOT NULL
    GROUP BY ALL
)
SELECT child_table, child_column, coalesce(len(held), 0) AS child_rows,
       coalesce(len(held) - list_count(held), 0) AS null_rows,
       coalesce(orphan_rows, 0) AS orphan_rows, coalesce(orphan_values, 0) AS orphan_values
FROM links LEFT JOIN orphans USING (child_table, child_column)
