-- with: supplier_items
SELECT
    idcontrato, code AS idadjudicatario, list_position,
    first_value(name) OVER (PARTITION BY code ORDER BY src_ord, list_position) AS nomeadjudicatario
FROM supplier_items WHERE code IS NOT NULL
QUALIFY list_position = min(list_position) OVER (PARTITION BY idcontrato, code)
