-- with: flat
SELECT
    idadjudicante, first(nomeadjudicante ORDER BY src_ord) AS nomeadjudicante,
    count(*) FILTER (selected) AS contracts, count(DISTINCT codigocpv) FILTER (selected) AS cpv_codes
FROM (
    SELECT *, is_kept AND tipoprocedimento = 'Concurso aberto' AND idadjudicante <> 'x'' OR ''1''=''1' AS selected
    FROM flat
)
GROUP BY idadjudicante HAVING contracts > 0
