-- with: awards
WITH shares AS (
    SELECT *, (price::DECIMAL(38, 2) * 100)::HUGEINT AS cents,
        sign(cents) * ((2 * abs(cents) + supplier_count) // (2 * supplier_count)) AS share_cents
    FROM awards WHERE division IS NOT NULL AND price IS NOT NULL
)
SELECT
    division, row_number() OVER (PARTITION BY division ORDER BY sum(share_cents) DESC, supplier) AS rank_no, supplier,
    (sum(share_cents)::DECIMAL(36, 0) * 0.01)::DECIMAL(38, 2) AS awarded_value, count(*) AS contracts
FROM shares GROUP BY division, supplier QUALIFY rank_no <= 10
