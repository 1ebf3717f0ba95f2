-- uses: enriched_cycles
SELECT cycle_id, parcelle_id, culture, annee, saison, rendement_t_ha, meteo_bilan_hydrique, meteo_jours_stress,
    alerte_deficit_hydrique, alerte_stress_thermique
FROM enriched_cycles
WHERE alerte_deficit_hydrique + alerte_stress_thermique > 0
