-- uses: weather_clean weekly_weather enriched_cycles
SELECT 'meteo' AS jeu, count(*) AS nb_lignes FROM meteo
UNION ALL SELECT 'parcelles', count(*) FROM parcelles
UNION ALL SELECT 'production', count(*) FROM production
UNION ALL SELECT 'marche', count(*) FROM marche
UNION ALL SELECT 'meteo_nettoyee', count(*) FROM weather_clean
UNION ALL SELECT 'meteo_hebdo', count(*) FROM weekly_weather
UNION ALL SELECT 'dataset_enrichi', count(*) FROM enriched_cycles
UNION ALL SELECT 'alerte_deficit_hydrique', count(*) FROM enriched_cycles WHERE alerte_deficit_hydrique = 1
UNION ALL SELECT 'alerte_stress_thermique', count(*) FROM enriched_cycles WHERE alerte_stress_thermique = 1
