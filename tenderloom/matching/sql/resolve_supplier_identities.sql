-- with: supplier_items
WITH RECURSIVE entries AS (
    SELECT DISTINCT
        item,
        CASE WHEN regexp_full_match(code, '[0-9]+') THEN code END AS number,
        regexp_replace(translate(lower(
            CASE WHEN contains(item, ' - ') THEN name WHEN number IS NULL THEN item END
        ), 'áàâãéêíóôõúüç', 'aaaaeeiooouuc'), '[^a-z0-9]', '', 'g') AS name_key
    FROM supplier_items WHERE item <> ''
), links AS (
    SELECT a.item AS source, b.item AS target FROM entries AS a JOIN entries AS b USING (number)
    UNION SELECT a.item, b.item FROM entries AS a JOIN entries AS b USING (name_key) WHERE name_key <> ''
), reached (supplier_entry, origin) AS (
    SELECT item, item FROM entries
    UNION
    SELECT target, origin FROM reached JOIN links ON source = supplier_entry WHERE target > origin
)
SELECT supplier_entry, min(origin) AS firm_id, count(*) OVER (PARTITION BY min(origin)) AS firm_entries
FROM reached GROUP BY supplier_entry
