SELECT order_product_sfid, order_sfid, confirmation_number, order_status, affiliated_partner_sfid,
       product_code, product_name, family, order_product_status, package_quote_uuid, created_ts,
       worth::DOUBLE AS booked_amount, old_system IS TRUE AS is_legacy
FROM $matched_lines
