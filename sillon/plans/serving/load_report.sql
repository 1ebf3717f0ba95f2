-- Rows kept and rejected by one load of the three daily tables, and their control totals.
-- uses: weather_clean conformed_cycles
WITH weather AS (
    SELECT round(precipitation_mm::DECIMAL(38, 9), 2) AS control
    FROM weather_clean
    WHERE (
        greatest(abs(temp_max), abs(temp_min), abs(temp_moy)) >= 999.995
        OR greatest(abs(heures_pluie), abs(vent_max_kmh), abs(ensoleillement_h)) >= 999.995
        OR abs(evapotranspiration) >= 9999.995
        OR greatest(abs(precipitation_mm), abs(bilan_hydrique)) >= 99999.995
    ) IS NOT TRUE
), quotes AS (
    SELECT CASE WHEN isfinite(prix_fcfa_kg) THEN round(prix_fcfa_kg)::BIGINT END AS control
    FROM marche
    WHERE (
        length(culture) > 50
        OR isfinite(prix_fcfa_kg) AND abs(prix_fcfa_kg) >= 99999999.5
        OR isfinite(demande_index) AND abs(demande_index) >= 999.995
    ) IS NOT TRUE
)
SELECT 'meteo' AS nom_table, count(*) AS nb_lignes, (SELECT count(*) FROM weather_clean) - count(*) AS nb_rejets,
    sum(control)::DECIMAL(38, 2) AS total_controle
FROM weather
UNION ALL
SELECT 'dataset_enrichi', count(*), (SELECT count(*) FROM production) - count(*),
    sum(marge_nette_fcfa_ha)::DECIMAL(38, 2)
FROM conformed_cycles
UNION ALL
SELECT 'marche', count(*), (SELECT count(*) FROM marche) - count(*), sum(control)::DECIMAL(38, 2)
FROM quotes
