-- with: keyed_rows
SELECT
    src_ord, idcontrato,
    if(place_seen[1] = 1, idlocalizacao, 0) AS idlocalizacao,
    if(type_seen[1] = 1, idtipocontrato, 0) AS idtipocontrato,
    if(basis_seen[1] = 1, idfundamentacao, 0) AS idfundamentacao
FROM keyed_rows WHERE delivery = 2
