-- The star's keys hold by construction, so only a missing name can break a constraint.
-- with: flat
SELECT table_name, 'not_null' AS rule, column_name, NULL::VARCHAR AS value, count(*) AS row_count
FROM (
    SELECT 'T_ADJUDICANTE', 'nomeadjudicante', first(nomeadjudicante ORDER BY src_ord) FROM flat GROUP BY idadjudicante
    UNION ALL
    SELECT 'T_ADJUDICATARIO', 'nomeadjudicatario', first(nomeadjudicatario ORDER BY src_ord)
    FROM flat WHERE idadjudicatario <> '' GROUP BY idadjudicatario
) AS members (table_name, column_name, name)
WHERE name IS NULL GROUP BY table_name, column_name
