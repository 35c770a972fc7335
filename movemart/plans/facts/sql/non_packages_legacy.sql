SELECT confirmation_number, order_product_uuid, product_code, unitprice::DOUBLE AS unitprice,
       pricing_strategy_code, billable_duration::DOUBLE AS billable_duration, family
FROM $legacy_lines
WHERE billable AND NOT quoted
