WITH filled AS (
    SELECT scenario_id, culture,
        coalesce(ph_sol, 6.5) AS ph_sol,
        coalesce(azote_n_ppm, 35) AS azote_n_ppm,
        coalesce(phosphore_p_ppm, 25) AS phosphore_p_ppm,
        coalesce(potassium_k_ppm, 140) AS potassium_k_ppm,
        coalesce(matiere_organique_pct, 3) AS matiere_organique_pct,
        coalesce(temp_moy_cycle, 28) AS temp_moy_cycle,
        coalesce(pluie_totale_mm, 280) AS pluie_totale_mm,
        coalesce(bilan_hydrique, 0) AS bilan_hydrique,
        coalesce(jours_stress, 5) AS jours_stress,
        coalesce(ensoleillement_h, 7) AS ensoleillement_h,
        coalesce(duree_cycle_jours, 120) AS duree_cycle_jours,
        coalesce(engrais_kg_ha, 130) AS engrais_kg_ha,
        coalesce(eau_irrigation_m3_ha, 380) AS eau_irrigation_m3_ha
    FROM scenarios
), judged AS (
    SELECT *,
        concat_ws(',',
            CASE WHEN (culture IN (SELECT culture FROM production)) IS NOT TRUE THEN 'culture' END,
            CASE WHEN ph_sol NOT BETWEEN 4 AND 9 THEN 'ph_sol' END,
            CASE WHEN NOT isfinite(azote_n_ppm) OR azote_n_ppm < 0 THEN 'azote_n_ppm' END,
            CASE WHEN NOT isfinite(phosphore_p_ppm) OR phosphore_p_ppm < 0 THEN 'phosphore_p_ppm' END,
            CASE WHEN NOT isfinite(potassium_k_ppm) OR potassium_k_ppm < 0 THEN 'potassium_k_ppm' END,
            CASE WHEN matiere_organique_pct NOT BETWEEN 0 AND 10 THEN 'matiere_organique_pct' END,
            CASE WHEN NOT isfinite(temp_moy_cycle) THEN 'temp_moy_cycle' END,
            CASE WHEN NOT isfinite(pluie_totale_mm) OR pluie_totale_mm < 0 THEN 'pluie_totale_mm' END,
            CASE WHEN NOT isfinite(bilan_hydrique) THEN 'bilan_hydrique' END,
            CASE WHEN jours_stress < 0 THEN 'jours_stress' END,
            CASE WHEN NOT isfinite(ensoleillement_h) OR ensoleillement_h < 0 THEN 'ensoleillement_h' END,
            CASE WHEN duree_cycle_jours < 30 THEN 'duree_cycle_jours' END,
            CASE WHEN NOT isfinite(engrais_kg_ha) OR engrais_kg_ha < 0 THEN 'engrais_kg_ha' END,
            CASE WHEN NOT isfinite(eau_irrigation_m3_ha) OR eau_irrigation_m3_ha < 0 THEN 'eau_irrigation_m3_ha' END
        ) AS failed
    FROM filled
)
SELECT * EXCLUDE (failed), failed = '' AS accepte, nullif(failed, '') AS motifs FROM judged
