-- uses: first_readings
SELECT
    raw.* REPLACE (
        CASE WHEN raw.temp_max > 50 THEN 50 ELSE raw.temp_max END AS temp_max,
        CASE WHEN raw.temp_min < 0 THEN 0 ELSE raw.temp_min END AS temp_min,
        CASE WHEN raw.precipitation_mm < 0 THEN 0 ELSE raw.precipitation_mm END AS precipitation_mm
    ),
    coalesce(raw.temp_max > 35 OR raw.temp_min < 15, false)::INT AS stress_thermique,
    raw.precipitation_mm - raw.evapotranspiration AS bilan_hydrique,
    month(jour)::INT AS mois,
    weekofyear(jour)::INT AS semaine,
    CASE
        WHEN month(jour) IN (12, 1, 2) THEN 'Harmattan'
        WHEN month(jour) <= 4 THEN 'Grande Saison Sèche'
        WHEN month(jour) <= 7 THEN 'Grande Saison Pluies'
        WHEN month(jour) = 8 THEN 'Petite Saison Sèche'
        ELSE 'Petite Saison Pluies'
    END AS saison
FROM first_readings AS raw
