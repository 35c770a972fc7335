WITH RECURSIVE item AS (
    SELECT DISTINCT order_sfid, product_code FROM bronze_order_product
    WHERE order_product_status NOT IN ('REMOVED', 'CANCELLED')
      AND order_sfid IS NOT NULL AND product_code IS NOT NULL
),
single AS (
    SELECT product_code, list(order_sfid) AS bought_on, (SELECT count(DISTINCT order_sfid) FROM item) AS baskets
    FROM item
    GROUP BY product_code
),
grown (codes, together_on, expected, all_baskets) AS (
    SELECT [product_code], bought_on, len(bought_on) / baskets, baskets FROM single
    UNION ALL
    SELECT list_append(codes, product_code), list_intersect(together_on, bought_on),
           expected * len(bought_on) / baskets, baskets
    FROM grown JOIN single ON product_code > codes[-1]
    WHERE len(list_intersect(together_on, bought_on)) * 100 >= greatest(baskets, 200)
)
SELECT array_to_string(codes, ' + ') AS bundle, len(codes) AS products, len(together_on) AS orders,
       orders / all_baskets AS support, orders / all_baskets / expected AS lift
FROM grown
WHERE len(codes) > 1
