SELECT * FROM bronze_order
