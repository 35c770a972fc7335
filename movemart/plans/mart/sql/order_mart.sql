WITH listed_orders AS (SELECT * FROM bronze_order),
     chosen_markets AS $order_markets,
     chosen_revenue AS $executed_revenue,
     chosen_packages AS $package,
     chosen_damages AS $damage_info
SELECT * FROM $mart_assembly
