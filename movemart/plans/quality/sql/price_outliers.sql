WITH priced AS (
    SELECT DISTINCT order_product_sfid, product_code, pricing_strategy_code, unitprice AS price
    FROM bronze_order_product
    WHERE unitprice IS NOT NULL
),
quartiles AS (
    SELECT product_code, pricing_strategy_code,
           list(price ORDER BY price)[ceil(count() / 4)::BIGINT] AS low,
           list(price ORDER BY price)[ceil(count() * 3 / 4)::BIGINT] AS high
    FROM priced
    GROUP BY ALL
)
SELECT order_product_sfid, product_code, pricing_strategy_code, price::DOUBLE AS unitprice,
       low::DOUBLE AS lower_quartile, high::DOUBLE AS upper_quartile
FROM priced JOIN quartiles USING (product_code, pricing_strategy_code)
WHERE greatest(low - price, price - high) > 3 * (high - low)
