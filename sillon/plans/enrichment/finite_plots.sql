SELECT DISTINCT
    * REPLACE (
        CASE WHEN isfinite(superficie_ha) THEN superficie_ha END AS superficie_ha,
        CASE WHEN isfinite(ph_sol) THEN ph_sol END AS ph_sol,
        CASE WHEN isfinite(azote_n_ppm) THEN azote_n_ppm END AS azote_n_ppm,
        CASE WHEN isfinite(phosphore_p_ppm) THEN phosphore_p_ppm END AS phosphore_p_ppm,
        CASE WHEN isfinite(potassium_k_ppm) THEN potassium_k_ppm END AS potassium_k_ppm,
        CASE WHEN isfinite(matiere_organique_pct) THEN matiere_organique_pct END AS matiere_organique_pct,
        CASE WHEN isfinite(capacite_retention_eau) THEN capacite_retention_eau END AS capacite_retention_eau
    )
FROM parcelles
