-- Every non-null foreign-key cell of the export.
-- with: export_rows
SELECT row_id, column_name, table_name, parent_table, cells[cell_no] AS parent_key
FROM export_rows
JOIN (VALUES
    ('T_FATO_CONTRATO', 9, 'idadjudicante_fk', 'T_ADJUDICANTE'),
    ('T_FATO_CONTRATO', 10, 'codigocpv_fk', 'T_CPV'),
    ('T_FATO_CONTRATO', 11, 'idlocalizacao', 'T_LOCALIZACAO'),
    ('T_FATO_CONTRATO', 12, 'idtipocontrato', 'T_TIPO_CONTRATO'),
    ('T_FATO_CONTRATO', 13, 'idfundamentacao', 'T_FUNDAMENTACAO'),
    ('T_CONTRATO_ADJUDICATARIO', 1, 'idcontrato', 'T_FATO_CONTRATO'),
    ('T_CONTRATO_ADJUDICATARIO', 2, 'idadjudicatario', 'T_ADJUDICATARIO')
) AS declared (table_name, cell_no, column_name, parent_table) USING (table_name)
WHERE parent_key IS NOT NULL
