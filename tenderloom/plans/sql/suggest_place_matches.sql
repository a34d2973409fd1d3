-- DuckDB measures edit distance in bytes, so the characters of each pair are first mapped to single bytes.
-- with: folded_places
WITH pairs AS (
    SELECT
        place.pais, place.distrito, place.concelho, official.geo_code, official.concelho AS official_name,
        array_to_string(list_distinct(string_split(place.municipality || official.municipality, '')), '') AS alphabet,
        array_to_string(list_transform(range(1, length(alphabet) + 2), lambda code: chr(code::INTEGER)), '') AS bytes,
        levenshtein(translate(place.municipality, alphabet, bytes), translate(official.municipality, alphabet, bytes))
            AS edit_distance
    FROM folded_places AS place JOIN folded_places AS official USING (country, district)
    WHERE place.geo_code IS NULL AND official.geo_code IS NOT NULL AND place.concelho || official.concelho IS NOT NULL
)
SELECT * EXCLUDE (alphabet, bytes) FROM pairs
QUALIFY row_number() OVER (PARTITION BY pais, distrito, concelho ORDER BY edit_distance, geo_code) = 1
    AND edit_distance > 0
