WITH counts AS (
    SELECT column_name, held, count() AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_order_product)
    UNPIVOT INCLUDE NULLS (held FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (held IS NULL), 0)::BIGINT AS null_rows, count(held) AS distinct_values,
       coalesce(max(n) FILTER (held IS NOT NULL), 0) AS top_value_rows
FROM (SELECT column_name FROM (DESCRIBE bronze_order_product)) LEFT JOIN counts USING (column_name)
GROUP BY ALL
