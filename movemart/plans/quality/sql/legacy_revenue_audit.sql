SELECT legacy.confirmation_number, legacy.amount::DOUBLE AS legacy_revenue,
       standard.amount::DOUBLE AS standard_revenue, coalesce(also_standard, 0)::DOUBLE AS counted_twice,
       CASE WHEN standard.confirmation_number IS NULL THEN 'lost'
            WHEN counted_twice <> 0 THEN 'double_counted'
            ELSE 'ok' END AS finding
FROM $legacy_amounts AS legacy
LEFT JOIN $standard_amounts AS standard ON standard.confirmation_number = legacy.confirmation_number
