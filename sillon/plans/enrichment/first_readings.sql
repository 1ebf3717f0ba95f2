-- The lowest-numbered reading of each site and day, with non-finite measures as nulls.
SELECT site_id, jour,
    CASE WHEN isfinite(temp_max) THEN temp_max END AS temp_max,
    CASE WHEN isfinite(temp_min) THEN temp_min END AS temp_min,
    CASE WHEN isfinite(temp_moy) THEN temp_moy END AS temp_moy,
    CASE WHEN isfinite(precipitation_mm) THEN precipitation_mm END AS precipitation_mm,
    CASE WHEN isfinite(heures_pluie) THEN heures_pluie END AS heures_pluie,
    CASE WHEN isfinite(evapotranspiration) THEN evapotranspiration END AS evapotranspiration,
    CASE WHEN isfinite(vent_max_kmh) THEN vent_max_kmh END AS vent_max_kmh,
    CASE WHEN isfinite(ensoleillement_h) THEN ensoleillement_h END AS ensoleillement_h
FROM meteo
WHERE jour IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, jour ORDER BY releve_id) = 1
