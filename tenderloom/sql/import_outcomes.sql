-- Each import row with what becomes of it.
-- with: foreign_key_cells
WITH readable AS (
    SELECT * FROM export_rows
    WHERE len(list_filter(
        CASE
            WHEN table_name = 'T_FATO_CONTRATO' THEN cells[11:13]
            WHEN table_name IN ('T_LOCALIZACAO', 'T_TIPO_CONTRATO', 'T_FUNDAMENTACAO') THEN cells[1:1]
            ELSE []
        END,
        lambda id: NOT regexp_full_match(id, '0|[1-9][0-9]{0,17}')
    )) = 0
), complete AS (
    SELECT * FROM readable
    WHERE key_1 IS NOT NULL
        AND (table_name IN ('T_FATO_CONTRATO', 'T_CPV', 'T_LOCALIZACAO') OR list_count(cells) = len(cells))
), firsts AS (
    SELECT * FROM complete QUALIFY row_id = min(row_id) OVER (PARTITION BY table_name, key_1, key_2)
), with_parents AS (
    SELECT * FROM firsts WHERE row_id NOT IN (
        SELECT cell.row_id FROM foreign_key_cells AS cell
        ANTI JOIN firsts AS parent ON parent.table_name = cell.parent_table AND parent.key_1 = cell.parent_key
    )
), loaded AS (
    SELECT * FROM with_parents WHERE row_id NOT IN (
        SELECT cell.row_id FROM foreign_key_cells AS cell
        ANTI JOIN with_parents AS parent ON parent.table_name = cell.parent_table AND parent.key_1 = cell.parent_key
    )
)
SELECT *, CASE
    WHEN row_id NOT IN (SELECT row_id FROM readable) THEN 'malformed'
    WHEN row_id NOT IN (SELECT row_id FROM complete) THEN 'null_value'
    WHEN row_id NOT IN (SELECT row_id FROM firsts) THEN 'duplicate_key'
    WHEN row_id NOT IN (SELECT row_id FROM loaded) THEN 'orphan'
    ELSE 'loaded'
END AS outcome
FROM import_rows
