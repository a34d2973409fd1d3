-- with: flat
WITH members (table_name, member, is_kept) AS (
    SELECT 'loaded', [src_ord::VARCHAR], is_kept FROM flat
    UNION ALL SELECT 'T_FATO_CONTRATO', [idcontrato], is_kept FROM flat
    UNION ALL SELECT 'T_ADJUDICANTE', [idadjudicante], is_kept FROM flat
    UNION ALL SELECT 'T_CPV', [codigocpv], is_kept FROM flat
    UNION ALL SELECT 'T_ADJUDICATARIO', [idadjudicatario], is_kept FROM flat WHERE idadjudicatario <> ''
    UNION ALL
    SELECT 'T_CONTRATO_ADJUDICATARIO', [idcontrato, idadjudicatario], is_kept FROM flat WHERE idadjudicatario <> ''
    UNION ALL SELECT 'T_LOCALIZACAO', [pais, distrito, concelho], is_kept FROM flat
    UNION ALL SELECT 'T_TIPO_CONTRATO', [tipocontrato, tipoprocedimento], is_kept FROM flat
    UNION ALL SELECT 'T_FUNDAMENTACAO', [fundamentacao], is_kept FROM flat
)
SELECT
    table_name, count(DISTINCT member) AS row_count,
    row_count - count(DISTINCT member) FILTER (is_kept) AS discarded_only
FROM unnest([
    'loaded', 'T_FATO_CONTRATO', 'T_ADJUDICANTE', 'T_CPV', 'T_ADJUDICATARIO', 'T_CONTRATO_ADJUDICATARIO',
    'T_LOCALIZACAO', 'T_TIPO_CONTRATO', 'T_FUNDAMENTACAO'
]) AS declared (table_name)
LEFT JOIN members USING (table_name)
GROUP BY table_name
