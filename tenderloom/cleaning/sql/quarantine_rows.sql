SELECT src_ord, idcontrato, concat_ws(
    ',',
    CASE WHEN coalesce(idcontrato, '') = '' THEN 'missing_id'
        WHEN NOT regexp_full_match(idcontrato, '[1-9][0-9]*') THEN 'bad_id' END,
    CASE WHEN coalesce(procedimentocentralizado, '') = '' THEN 'missing_flag' END
) AS reasons
FROM contract_rows WHERE reasons <> ''
