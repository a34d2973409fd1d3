-- with: foreign_key_cells
SELECT cell.* RENAME (parent_key AS missing_key)
FROM foreign_key_cells AS cell
ANTI JOIN export_rows AS parent ON parent.table_name = cell.parent_table AND parent.key_1 = cell.parent_key
