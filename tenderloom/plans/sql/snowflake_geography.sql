-- with: places
WITH countries AS (
    SELECT pais, row_number() OVER (ORDER BY min(seen_at)) AS id FROM places WHERE pais IS NOT NULL GROUP BY pais
), districts AS (
    SELECT pais, distrito, row_number() OVER (ORDER BY min(seen_at)) AS id
    FROM places WHERE pais || distrito IS NOT NULL GROUP BY pais, distrito
), municipalities AS (
    SELECT pais, distrito, concelho, row_number() OVER (ORDER BY min(seen_at)) AS id
    FROM places WHERE pais || distrito || concelho IS NOT NULL GROUP BY pais, distrito, concelho
)
SELECT 'country' AS geo_level, id AS member_id, pais AS member_name, NULL::BIGINT AS parent_id FROM countries
UNION ALL
SELECT 'district', districts.id, distrito, countries.id FROM districts JOIN countries USING (pais)
UNION ALL
SELECT 'municipality', municipalities.id, concelho, districts.id
FROM municipalities JOIN districts USING (pais, distrito)
