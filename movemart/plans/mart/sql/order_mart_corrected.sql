WITH bronze_order AS (SELECT DISTINCT * FROM bronze_order),
     bronze_order_product AS (SELECT DISTINCT * FROM bronze_order_product),
     bronze_job_slot AS (SELECT DISTINCT * FROM bronze_job_slot),
     bronze_transaction AS (SELECT DISTINCT * FROM bronze_transaction),
     bronze_order_review AS (SELECT DISTINCT * FROM bronze_order_review),
     bronze_product AS (
         SELECT DISTINCT ON (product_code) * FROM bronze_product ORDER BY name NULLS LAST, family NULLS LAST
     ),
     bronze_market AS (SELECT market_code, min(name) AS name FROM bronze_market GROUP BY ALL),
     bronze_account AS (SELECT account_sfid, min(name) AS name FROM bronze_account GROUP BY ALL),
     listed_orders AS (
         SELECT DISTINCT ON (confirmation_number) * FROM bronze_order
         ORDER BY system_updated_ts DESC NULLS LAST, order_sfid
     ),
     chosen_markets AS $order_markets_first_last,
     chosen_revenue AS $executed_revenue_coalesced,
     chosen_packages AS (SELECT * EXCLUDE (package_lines) FROM $package_first),
     chosen_damages AS $damage_info_corrected
SELECT * FROM $mart_assembly
