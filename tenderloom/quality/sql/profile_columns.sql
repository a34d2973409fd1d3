WITH cells AS (
    SELECT column_name, cell, count(cell) OVER (PARTITION BY column_name, cell) AS copies
    FROM contract_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (src_ord, received_at))))
)
SELECT
    column_name,
    count(copies) FILTER (cell IS NULL) AS null_cells,
    count(*) FILTER (cell = '') AS empty_cells,
    count(DISTINCT cell) AS distinct_values,
    max(length(cell)) AS max_length,
    count(*) FILTER (regexp_full_match(cell, '-?[0-9]+([.,][0-9]+)?')) AS number_cells,
    count(try_cast(cell AS DATE))
        FILTER (regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND cell >= '0001') AS date_cells,
    count(*) FILTER (contains(cell, ' - ')) AS composite_cells,
    count(*) FILTER (contains(cell, ' | ')) AS list_cells,
    first(cell ORDER BY copies DESC, cell) AS top_value,
    coalesce(max(copies), 0) AS top_count
FROM (SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (src_ord, received_at) FROM contract_rows))
LEFT JOIN cells USING (column_name)
GROUP BY column_name
