-- Each distinct place of each contract, with the position of its first mention.
-- with: contracts
SELECT
    idcontrato,
    nullif(string_split(item, ', ')[1], '') AS pais,
    nullif(string_split(item, ', ')[2], '') AS distrito,
    nullif(string_split(item, ', ')[3], '') AS concelho,
    min([src_ord, list_position]) AS seen_at
FROM (
    SELECT idcontrato, src_ord, unnest(items) AS item, generate_subscripts(items, 1) AS list_position
    FROM (SELECT *, string_split(localexecucao, ' | ') AS items FROM contracts)
)
WHERE coalesce(pais, distrito, concelho) IS NOT NULL
GROUP BY ALL
