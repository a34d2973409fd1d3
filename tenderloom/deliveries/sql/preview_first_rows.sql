SELECT row_number() OVER (ORDER BY src_ord) AS row_no, * EXCLUDE (received_at) FROM contract_rows QUALIFY row_no <= 5
