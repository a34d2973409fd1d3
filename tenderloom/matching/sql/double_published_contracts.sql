-- with: contracts
WITH described AS (
    SELECT *, list_distinct(
        regexp_extract_all(translate(lower(objectocontrato), 'áàâãéêíóôõúüç', 'aaaaeeiooouuc'), '[a-z0-9]+')
    ) AS words
    FROM contracts WHERE len(words) > 0
)
SELECT
    a.idcontrato AS first_id, b.idcontrato AS second_id,
    len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS similarity
FROM described AS a JOIN described AS b USING (buyer, price, signed_on, adjudicatarios)
WHERE a.src_ord < b.src_ord AND similarity >= 0.6
