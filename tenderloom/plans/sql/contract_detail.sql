-- with: flat
SELECT
    idcontrato, objectocontrato, precocontratual, tipocontrato, tipoprocedimento, fundamentacao,
    pais, distrito, concelho,
    idadjudicante, first_value(nomeadjudicante) OVER (PARTITION BY idadjudicante ORDER BY src_ord) AS nomeadjudicante,
    codigocpv, first_value(descricaocpv) OVER (PARTITION BY codigocpv ORDER BY src_ord) AS descricaocpv,
    coalesce(linked, '') AS supplier_ids
FROM flat
LEFT JOIN (
    SELECT idcontrato, string_agg(DISTINCT idadjudicatario, ';' ORDER BY idadjudicatario) AS linked
    FROM flat WHERE idadjudicatario <> '' GROUP BY idcontrato
) USING (idcontrato)
QUALIFY is_kept
