-- uses: finite_cycles finite_plots soil_fertility_index cycle_weather_summary cycle_economics
SELECT cycles.*,
    production_totale_t,
    plots.* EXCLUDE (parcelle_id, site_id, culture),
    weather.* EXCLUDE (cycle_id, site_id),
    prix_moy_fcfa_kg,
    indice_fertilite_sol,
    round((
        0.5 * meteo_jours_stress::DOUBLE / nullif(date_recolte - date_semis, 0)
        + 0.5 * least(coalesce(abs(meteo_bilan_hydrique), 300), 300) / 300
    )::DECIMAL(38, 12), 4)::DOUBLE AS score_risque_climatique,
    round((100 * rendement_t_ha / nullif(meteo_pluie_totale_mm, 0))::DECIMAL(38, 11), 4)::DOUBLE AS efficience_eau,
    round((100 * rendement_t_ha / nullif(engrais_kg_ha, 0))::DECIMAL(38, 11), 4)::DOUBLE AS efficience_engrais,
    revenu_brut_fcfa_ha,
    cout_intrants_fcfa_ha,
    marge_nette_fcfa_ha,
    coalesce(meteo_bilan_hydrique < -100, false)::INT AS alerte_deficit_hydrique,
    coalesce(meteo_jours_stress > 10, false)::INT AS alerte_stress_thermique
FROM finite_cycles AS cycles
JOIN cycle_weather_summary AS weather ON weather.cycle_id = cycles.cycle_id
JOIN cycle_economics AS economics ON economics.cycle_id = cycles.cycle_id
LEFT JOIN finite_plots AS plots ON plots.parcelle_id = cycles.parcelle_id
LEFT JOIN soil_fertility_index AS soil ON soil.parcelle_id = cycles.parcelle_id
