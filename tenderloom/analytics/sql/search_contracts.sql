-- with: contracts
SELECT idcontrato, objectocontrato, buyer, price FROM contracts
WHERE list_has_all(
    regexp_extract_all(translate(lower(objectocontrato), 'áàâãéêíóôõúüç', 'aaaaeeiooouuc'), '[a-z0-9]+'),
    ['gestao', 'armazem']
)
