-- with: corrected_contracts
SELECT
    date_trunc('month', signed_on)::DATE AS month_start,
    count(*) FILTER (NOT is_after) AS contracts_before, count(*) FILTER (is_after) AS contracts_after,
    coalesce(sum(price) FILTER (NOT is_after), 0) AS value_before,
    coalesce(sum(price) FILTER (is_after), 0) AS value_after
FROM (SELECT *, false AS is_after FROM contracts UNION ALL SELECT *, true FROM corrected_contracts)
WHERE signed_on IS NOT NULL GROUP BY month_start
