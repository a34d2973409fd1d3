-- with: export_rows
SELECT table_name, key_1, key_2, count(*) AS row_count, count(DISTINCT cells) AS versions, min(row_id) AS first_row_id
FROM export_rows WHERE key_1 || key_2 IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
