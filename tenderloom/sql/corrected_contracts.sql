-- The contracts after the updates, the latest record winning.
-- with: contracts
SELECT * FROM (SELECT * FROM contracts UNION ALL SELECT * FROM typed_rows WHERE has_id AND is_update)
QUALIFY row_number() OVER (PARTITION BY idcontrato ORDER BY received_at DESC, is_update DESC, src_ord DESC) = 1
