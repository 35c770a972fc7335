SELECT confirmation_number, amount::DOUBLE AS executed_revenue FROM $standard_amounts
