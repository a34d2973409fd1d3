-- The official entries and the places in use, with their names trimmed and folded.
-- with: places
SELECT
    *,
    translate(lower(trim(pais, ' ')), 'áàâãéêíóôõúüç', 'aaaaeeiooouuc') AS country,
    translate(lower(trim(distrito, ' ')), 'áàâãéêíóôõúüç', 'aaaaeeiooouuc') AS district,
    translate(lower(trim(concelho, ' ')), 'áàâãéêíóôõúüç', 'aaaaeeiooouuc') AS municipality
FROM (
    SELECT * FROM geo_codes
    UNION ALL BY NAME
    SELECT pais, distrito, concelho, count(*) AS contracts FROM places GROUP BY ALL
)
