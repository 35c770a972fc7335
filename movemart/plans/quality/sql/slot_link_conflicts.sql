WITH line AS (SELECT DISTINCT * FROM bronze_order_product),
found AS (
    SELECT job_slot_sfid, count(a.order_product_sfid) > 0 AS by_sfid, count(b.order_product_sfid) AS by_uuid,
           bool_and(a.order_product_sfid = b.order_product_sfid) AS agree,
           min(a.order_sfid) AS order_by_sfid, min(b.order_sfid) AS order_by_uuid
    FROM (SELECT DISTINCT * FROM bronze_job_slot) AS slot
    LEFT JOIN line AS a ON a.order_product_sfid = slot.order_product_sfid
    LEFT JOIN line AS b ON b.order_product_uuid = slot.order_product_uuid
    GROUP BY ALL
)
SELECT job_slot_sfid,
       CASE WHEN NOT by_sfid THEN if(by_uuid = 0, 'no_line', 'uuid_only')
            WHEN by_uuid = 0 THEN 'sfid_only'
            ELSE if(by_uuid > 1, 'shared_uuid', 'different_lines') END AS issue,
       order_by_sfid, order_by_uuid
FROM found
WHERE agree IS NOT TRUE
