-- with: typed_rows
SELECT DISTINCT
    correction.src_ord AS update_ord, original.src_ord AS original_ord, idcontrato,
    original.price AS old_price, correction.price AS new_price,
    correction.price::DECIMAL(38, 2) - original.price AS price_change
FROM typed_rows AS correction JOIN typed_rows AS original USING (idcontrato)
WHERE correction.is_update AND NOT original.is_update AND original.has_id
    AND correction.received_at BETWEEN original.received_at AND original.received_at + INTERVAL 720 HOUR
