-- with: supplier_items
WITH mentions (party_role, party_code, name, seen_at) AS (
    SELECT 'buyer', buyer, regexp_extract(adjudicante, '(?s) - (.*)', 1), [src_ord, 1] FROM contracts
    UNION ALL SELECT 'supplier', code, name, [src_ord, list_position] FROM supplier_items
), spelled AS (
    SELECT party_role, party_code, name, count(*) AS uses, min(seen_at) AS seen_at
    FROM mentions WHERE party_code <> '' AND name <> '' GROUP BY ALL
)
SELECT
    party_role, party_code, sum(uses)::BIGINT AS mentions, count(*) AS spellings,
    first(name ORDER BY seen_at) AS first_name,
    first(name ORDER BY uses DESC, seen_at) AS usual_name, max(uses) AS usual_mentions
FROM spelled GROUP BY party_role, party_code
