-- with: supplier_items
WITH names AS (
    SELECT DISTINCT translate(lower(name), 'áàâãéêíóôõúüç', 'aaaaeeiooouuc') AS folded FROM supplier_items
), grams AS (
    SELECT *, count(*) OVER (PARTITION BY folded) AS size
    FROM (SELECT DISTINCT folded, substr(folded, unnest(range(1, length(folded) - 1)), 3) AS gram FROM names)
)
SELECT a.folded AS name_a, b.folded AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams AS a JOIN grams AS b ON a.gram = b.gram AND a.folded < b.folded
GROUP BY a.folded, b.folded, a.size, b.size HAVING similarity >= 0.8
