WITH identified AS (
    SELECT * FROM contract_rows WHERE regexp_full_match(idcontrato, '[1-9][0-9]*')
), pairs (relationship, idcontrato, member) AS (
    SELECT 'buyer', idcontrato, string_split(adjudicante, ' - ')[1] FROM identified
    UNION SELECT 'cpv', idcontrato, string_split(cpv, ' - ')[1] FROM identified
    UNION SELECT 'supplier', idcontrato, string_split(unnest(string_split(adjudicatarios, ' | ')), ' - ')[1]
        FROM identified
    UNION SELECT 'place', idcontrato, unnest(string_split(localexecucao, ' | ')) FROM identified
), degrees AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY relationship, idcontrato) AS of_contract,
        count(*) OVER (PARTITION BY relationship, member) AS of_member
    FROM pairs WHERE member <> ''
)
SELECT
    relationship, count(member) AS pairs, count(DISTINCT idcontrato) AS contracts, count(DISTINCT member) AS members,
    coalesce(max(of_contract), 0) AS max_members, coalesce(max(of_member), 0) AS max_contracts,
    CASE WHEN max_members > 1 THEN if(max_contracts > 1, 'M:N', '1:N')
        ELSE if(max_contracts > 1, 'N:1', '1:1') END AS kind
FROM (VALUES ('buyer'), ('cpv'), ('supplier'), ('place')) AS declared (relationship)
LEFT JOIN degrees USING (relationship)
GROUP BY relationship
