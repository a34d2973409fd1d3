-- The first row of each usable id.
-- with: typed_rows
SELECT * FROM typed_rows
WHERE has_id AND NOT is_update
QUALIFY row_number() OVER (PARTITION BY idcontrato ORDER BY src_ord) = 1
