-- with: flat
SELECT idadjudicante, first(nomeadjudicante ORDER BY src_ord) AS nomeadjudicante FROM flat GROUP BY idadjudicante
