WITH cells AS (
    SELECT * FROM (
        SELECT corrected, order_sfid, COLUMNS('revenue|number_of|minutes|amm?ount|_count|_total')::DECIMAL(38, 4)
        FROM (
            SELECT false AS corrected, * FROM $order_mart
            UNION ALL BY NAME
            SELECT true AS corrected, * FROM $order_mart_corrected
        )
    )
    UNPIVOT INCLUDE NULLS (held FOR figure IN (COLUMNS(* EXCLUDE (corrected, order_sfid))))
),
per_order AS (
    SELECT figure, sum(held) FILTER (NOT corrected) AS was, sum(held) FILTER (corrected) AS becomes,
           bool_or(corrected) AND max(held) FILTER (NOT corrected) IS DISTINCT FROM becomes AS changed
    FROM cells
    GROUP BY figure, order_sfid
),
figures AS (
    SELECT column_name AS figure FROM (DESCRIBE SELECT * FROM $order_mart)
    WHERE column_type IN ('BIGINT', 'DOUBLE') AND column_name <> 'order_review_score'
)
SELECT figure, count() FILTER (changed) AS orders_changed, coalesce(sum(was), 0)::DOUBLE AS established_total,
       coalesce(sum(becomes), 0)::DOUBLE AS corrected_total
FROM figures LEFT JOIN per_order USING (figure)
GROUP BY ALL
