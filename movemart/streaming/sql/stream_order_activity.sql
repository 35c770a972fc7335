WITH lines AS (
    SELECT order_product_sfid, order_product_uuid, confirmation_number
    FROM bronze_order_product JOIN bronze_order USING (order_sfid)
),
concerns (kind, id, confirmation_number) AS (
    SELECT 'line', order_product_sfid, confirmation_number FROM lines
    UNION
    SELECT 'slot', job_slot_sfid, confirmation_number
    FROM bronze_job_slot JOIN lines USING (order_product_sfid)
    UNION
    SELECT 'slot', job_slot_sfid, confirmation_number
    FROM bronze_job_slot JOIN lines USING (order_product_uuid)
    UNION
    SELECT 'transaction', transaction_sfid, confirmation_number
    FROM bronze_transaction JOIN bronze_order ON order_uuid = order_code
    UNION
    SELECT 'transaction', transaction_sfid, confirmation_number
    FROM bronze_transaction
    JOIN bronze_job_slot USING (job_slot_sfid)
    JOIN lines USING (order_product_sfid)
    UNION
    SELECT 'case', case_sfid, confirmation_number
    FROM bronze_case JOIN bronze_order USING (order_sfid)
    UNION
    SELECT 'review', review_sfid, confirmation_number
    FROM bronze_order_review AS review JOIN bronze_order ON review.order_code = confirmation_number
)
SELECT
    confirmation_number,
    count(*) FILTER (kind = 'line') AS line_count,
    count(*) FILTER (kind = 'slot') AS slot_count,
    count(*) FILTER (kind = 'transaction') AS transaction_count,
    count(*) FILTER (kind = 'case') AS case_count,
    count(*) FILTER (kind = 'review') AS review_count
FROM concerns
WHERE confirmation_number IS NOT NULL
GROUP BY confirmation_number
