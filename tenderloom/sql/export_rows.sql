-- The import rows that name a star table and have its number of cells.
SELECT *, cells[1] AS key_1, CASE WHEN table_name = 'T_CONTRATO_ADJUDICATARIO' THEN cells[2] ELSE '' END AS key_2
FROM import_rows
WHERE len(cells) = CASE
    WHEN table_name = 'T_FATO_CONTRATO' THEN 13
    WHEN table_name = 'T_LOCALIZACAO' THEN 4
    WHEN table_name = 'T_TIPO_CONTRATO' THEN 3
    WHEN table_name IN ('T_ADJUDICANTE', 'T_ADJUDICATARIO', 'T_CONTRATO_ADJUDICATARIO', 'T_CPV', 'T_FUNDAMENTACAO')
        THEN 2
END
