-- Every item of every contract's supplier list.
-- with: contracts
SELECT
    *,
    nullif(string_split(item, ' - ')[1], '') AS code,
    nullif(regexp_extract(item, '(?s) - (.*)', 1), '') AS name
FROM (
    SELECT idcontrato, src_ord, unnest(items) AS item, generate_subscripts(items, 1) AS list_position
    FROM (SELECT *, string_split(adjudicatarios, ' | ') AS items FROM contracts)
)
