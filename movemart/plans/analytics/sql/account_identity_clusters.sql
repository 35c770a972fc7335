WITH RECURSIVE login AS (SELECT DISTINCT account_sfid, account_uuid FROM bronze_order WHERE account_sfid IS NOT NULL),
link AS (SELECT DISTINCT a.account_sfid AS one, b.account_sfid AS other FROM login AS a JOIN login AS b USING (account_uuid)),
reach (account_sfid, member) AS (
    SELECT account_sfid, account_sfid FROM login
    UNION
    SELECT account_sfid, other FROM reach JOIN link ON one = member
)
SELECT reach.account_sfid, min(member) AS cluster_sfid, count(DISTINCT member) AS cluster_accounts,
       count(DISTINCT order_sfid) AS cluster_orders
FROM reach JOIN bronze_order ON bronze_order.account_sfid = member
GROUP BY ALL
