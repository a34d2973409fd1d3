-- with: export_rows
SELECT
    table_name, column_name, count(row_id) AS row_count,
    count(row_id) FILTER (cells[cell_no] IS NULL) AS null_count,
    min(row_id) FILTER (cells[cell_no] IS NULL) AS first_row_id
FROM (VALUES
    ('T_FATO_CONTRATO', 1, 'idcontrato'),
    ('T_ADJUDICANTE', 1, 'idadjudicante'), ('T_ADJUDICANTE', 2, 'nomeadjudicante'),
    ('T_ADJUDICATARIO', 1, 'idadjudicatario'), ('T_ADJUDICATARIO', 2, 'nomeadjudicatario'),
    ('T_CONTRATO_ADJUDICATARIO', 1, 'idcontrato'), ('T_CONTRATO_ADJUDICATARIO', 2, 'idadjudicatario'),
    ('T_CPV', 1, 'codigocpv'),
    ('T_TIPO_CONTRATO', 2, 'tipocontrato'), ('T_TIPO_CONTRATO', 3, 'tipoprocedimento'),
    ('T_FUNDAMENTACAO', 2, 'fundamentacao')
) AS required (table_name, cell_no, column_name)
LEFT JOIN export_rows USING (table_name)
GROUP BY table_name, column_name
