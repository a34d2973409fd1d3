-- with: flat
SELECT idadjudicatario, first(nomeadjudicatario ORDER BY src_ord) AS nomeadjudicatario
FROM flat WHERE idadjudicatario <> '' GROUP BY idadjudicatario
