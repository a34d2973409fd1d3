SELECT * EXCLUDE (src_ord, received_at), src_ord, count(*) OVER (PARTITION BY idcontrato) AS rows_seen
FROM contract_rows WHERE regexp_full_match(idcontrato, '[1-9][0-9]*')
QUALIFY src_ord = min(src_ord) OVER (PARTITION BY idcontrato)
