-- with: flat
SELECT DISTINCT idcontrato, idadjudicatario FROM flat WHERE idadjudicatario <> ''
