-- with: folded_places
SELECT
    pais, distrito, concelho, contracts,
    (SELECT min(geo_code) FROM folded_places
        WHERE country = place.country AND district IS NULL AND municipality IS NULL) AS country_code,
    (SELECT min(geo_code) FROM folded_places
        WHERE country = place.country AND district = place.district AND municipality IS NULL) AS district_code,
    (SELECT min(geo_code) FROM folded_places
        WHERE country = place.country AND district = place.district AND municipality = place.municipality)
        AS municipality_code
FROM folded_places AS place WHERE geo_code IS NULL
