-- The rows of the enriched serving table, without their load time.
-- uses: enriched_cycles
SELECT cycle_id, site_id, parcelle_id, culture, annee, saison,
    round(rendement_t_ha::DECIMAL(38, 9), 3)::DECIMAL(8, 3) AS rendement_t_ha,
    production_totale_t::DECIMAL(10, 3) AS production_totale_t,
    COLUMNS('^(indice_fertilite_sol|score_risque_climatique)$')::DECIMAL(6, 4),
    COLUMNS('^efficience_')::DECIMAL(8, 4),
    COLUMNS('_fcfa_ha$')::DECIMAL(12, 0),
    COLUMNS('^alerte_'),
    NULL::VARCHAR AS categorie_performance,
    COLUMNS('^meteo_(pluie_totale_mm|bilan_hydrique)$')::DECIMAL(8, 2),
    meteo_jours_stress,
    meteo_temp_moy_cycle::DECIMAL(5, 2) AS meteo_temp_moy_cycle
FROM enriched_cycles
WHERE (
    length(parcelle_id) > 10
    OR greatest(length(culture), length(saison)) > 50
    OR abs(rendement_t_ha) >= 99999.9995
    OR abs(production_totale_t) >= 1e7
    OR greatest(abs(indice_fertilite_sol), abs(score_risque_climatique)) >= 100
    OR greatest(abs(efficience_eau), abs(efficience_engrais)) >= 1e4
    OR greatest(abs(revenu_brut_fcfa_ha), abs(cout_intrants_fcfa_ha), abs(marge_nette_fcfa_ha)) >= 1e12
    OR greatest(abs(meteo_pluie_totale_mm), abs(meteo_bilan_hydrique)) >= 1e6
    OR abs(meteo_temp_moy_cycle) >= 1000
) IS NOT TRUE
