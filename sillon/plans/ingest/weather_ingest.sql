-- uses: response_bodies
WITH arrays AS (
    SELECT reponse_id, site_id, times,
        [
            [
                CASE WHEN json_type(element) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(element AS DOUBLE) END
                FOR element IN TRY_CAST(field AS JSON[])
            ]
            FOR field IN json_extract(body, [
                '$.daily.temperature_2m_max', '$.daily.temperature_2m_min', '$.daily.temperature_2m_mean',
                '$.daily.precipitation_sum', '$.daily.precipitation_hours', '$.daily.et0_fao_evapotranspiration',
                '$.daily.windspeed_10m_max', '$.daily.sunshine_duration'
            ])
        ] AS measures
    FROM response_bodies
), days AS (
    SELECT reponse_id, (place - 1)::INT AS rang, site_id, TRY_CAST(times[place] AS DATE) AS jour,
        measures[1][place] AS temp_max,
        measures[2][place] AS temp_min,
        measures[3][place] AS temp_moy,
        measures[4][place] AS precipitation_mm,
        measures[5][place] AS heures_pluie,
        measures[6][place] AS evapotranspiration,
        measures[7][place] AS vent_max_kmh,
        measures[8][place] / 3600 AS ensoleillement_h
    FROM (SELECT *, generate_subscripts(times, 1) AS place FROM arrays)
    WHERE regexp_full_match(times[place], '\d{4}-\d{2}-\d{2}')
)
SELECT *,
    coalesce(temp_max > 35 OR temp_min < 15, false)::INT AS stress_thermique,
    precipitation_mm - evapotranspiration AS bilan_hydrique,
    month(jour)::INT AS mois,
    weekofyear(jour)::INT AS semaine,
    CASE
        WHEN month(jour) IN (12, 1, 2) THEN 'Harmattan'
        WHEN month(jour) <= 4 THEN 'Grande Saison Sèche'
        WHEN month(jour) <= 7 THEN 'Grande Saison Pluies'
        WHEN month(jour) = 8 THEN 'Petite Saison Sèche'
        ELSE 'Petite Saison Pluies'
    END AS saison
FROM days
WHERE jour IS NOT NULL
