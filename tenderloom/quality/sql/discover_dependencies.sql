-- A row of nulls without a position keeps every pair of columns in the result when there are no contracts.
-- with: contracts
WITH cells AS (
    SELECT src_ord, column_name, coalesce(cell, '') AS cell
    FROM (SELECT * FROM contracts UNION ALL BY NAME SELECT NULL AS src_ord)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        tipocontrato, tipoprocedimento, adjudicante, adjudicatarios, cpv, localexecucao, fundamentacao,
        procedimentocentralizado, descracordoquadro
    ))
), combinations AS (
    SELECT
        a.column_name AS left_column, b.column_name AS right_column, a.cell AS left_value, b.cell,
        count(a.src_ord) AS holders
    FROM cells AS a JOIN cells AS b ON a.src_ord IS NOT DISTINCT FROM b.src_ord AND a.column_name <> b.column_name
    GROUP BY ALL
), lefts AS (
    SELECT left_column, right_column, left_value, sum(holders) AS total, total - max(holders) AS strays
    FROM combinations GROUP BY left_column, right_column, left_value
)
SELECT
    left_column, right_column, count(*) FILTER (total > 0) AS left_values,
    count(*) FILTER (strays > 0) AS violating_values, sum(strays)::BIGINT AS violating_rows
FROM lefts GROUP BY ALL
