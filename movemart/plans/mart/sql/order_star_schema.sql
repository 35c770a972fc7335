-- The keys are those of a first load, which numbers the members in order.
WITH mart AS MATERIALIZED $order_mart_corrected,
members AS (
    SELECT dimension, code, row_number() OVER (PARTITION BY dimension ORDER BY code) AS key
    FROM (
        SELECT DISTINCT
            unnest(['market', 'market', 'account', 'account', 'package']) AS dimension,
            unnest([
                start_market_code, end_market_code, account_sfid, affiliated_partner_sfid,
                package_code
            ]) AS code
        FROM mart
    )
    WHERE code IS NOT NULL
)
SELECT
    confirmation_number,
    coalesce(origin.key, 0) AS start_market_key,
    coalesce(destination.key, 0) AS end_market_key,
    coalesce(account.key, 0) AS account_key,
    coalesce(partner.key, 0) AS partner_key,
    coalesce(package.key, 0) AS package_key,
    coalesce(strftime(created_ts, '%Y%m%d')::INT, 0) AS booked_date_key,
    coalesce(strftime(booked_start_time_at_move_start, '%Y%m%d')::INT, 0) AS move_date_key,
    start_market_code,
    end_market_code,
    account_sfid,
    (SELECT min(name) FROM bronze_account WHERE account_sfid = mart.account_sfid) AS account_name,
    affiliated_partner_sfid,
    package_code,
    executed_revenue,
    payment_amount,
    pro_payment_total
FROM mart
LEFT JOIN members AS origin ON origin.dimension = 'market' AND origin.code = start_market_code
LEFT JOIN members AS destination
    ON destination.dimension = 'market' AND destination.code = end_market_code
LEFT JOIN members AS account ON account.dimension = 'account' AND account.code = account_sfid
LEFT JOIN members AS partner
    ON partner.dimension = 'account' AND partner.code = affiliated_partner_sfid
LEFT JOIN members AS package ON package.dimension = 'package' AND package.code = package_code
