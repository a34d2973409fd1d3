-- with: import_outcomes
SELECT row_id, table_name, outcome FROM import_outcomes
