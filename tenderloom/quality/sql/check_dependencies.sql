-- with: supplier_items, places
SELECT
    dependency, left_value, count(DISTINCT coalesce(right_value, '')) AS right_values,
    count(DISTINCT idcontrato) AS contracts
FROM (
    SELECT 'buyer_name', buyer, regexp_extract(adjudicante, '(?s) - (.*)', 1), idcontrato FROM contracts
    UNION ALL SELECT 'cpv_description', string_split(cpv, ' - ')[1],
        regexp_extract(cpv, '(?s) - (.*)', 1), idcontrato FROM contracts
    UNION ALL SELECT 'supplier_name', code, name, idcontrato FROM supplier_items
    UNION ALL SELECT 'district_country', distrito, pais, idcontrato FROM places
    UNION ALL SELECT 'municipality_district', concelho, distrito, idcontrato FROM places
    UNION ALL SELECT 'type_procedure', tipocontrato, tipoprocedimento, idcontrato FROM contracts
) AS pairs (dependency, left_value, right_value, idcontrato)
WHERE left_value <> ''
GROUP BY ALL HAVING right_values > 1
