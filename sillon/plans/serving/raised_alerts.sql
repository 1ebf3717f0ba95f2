-- The alerts of a run, without its time.
-- uses: enriched_cycles
SELECT cycle_id, 'DEFICIT_HYDRIQUE' AS type_alerte, site_id, parcelle_id, culture, annee, saison,
    'CRITIQUE' AS severite,
    'Bilan hydrique de ' || meteo_bilan_hydrique::DECIMAL(18, 1) || ' mm — irrigation urgente' AS message,
    meteo_bilan_hydrique AS valeur, -100::DOUBLE AS seuil, false AS resolue
FROM enriched_cycles
WHERE alerte_deficit_hydrique = 1
UNION ALL
SELECT cycle_id, 'STRESS_THERMIQUE', site_id, parcelle_id, culture, annee, saison,
    'AVERTISSEMENT',
    meteo_jours_stress || ' jours de stress thermique détectés',
    meteo_jours_stress, 10, false
FROM enriched_cycles
WHERE alerte_stress_thermique = 1
