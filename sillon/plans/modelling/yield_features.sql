-- uses: enriched_cycles crop_codes
SELECT *
FROM (
    SELECT cycle_id, culture, rendement_t_ha, indice_fertilite_sol, score_risque_climatique, meteo_temp_moy_cycle,
        meteo_pluie_totale_mm, meteo_bilan_hydrique, meteo_jours_stress, meteo_ensoleillement_moy_h,
        (date_recolte - date_semis)::INT AS duree_cycle_jours, engrais_kg_ha, eau_irrigation_m3_ha,
        ph_sol, azote_n_ppm, phosphore_p_ppm, potassium_k_ppm, matiere_organique_pct, culture_enc
    FROM enriched_cycles
    JOIN crop_codes USING (culture)
)
WHERE COLUMNS(*) IS NOT NULL
