WITH bronze_order AS $order_upsert
SELECT * FROM $order_mart
