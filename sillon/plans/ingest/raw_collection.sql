-- uses: weather_ingest
WITH landed AS (
    SELECT 'meteo' AS jeu, NULL AS culture, precipitation_mm AS control,
        temp_max + temp_min + temp_moy + precipitation_mm + heures_pluie + evapotranspiration + vent_max_kmh
            + ensoleillement_h AS numbers,
        '' AS labels
    FROM weather_ingest
    UNION ALL
    SELECT 'parcelles', culture, superficie_ha,
        superficie_ha + ph_sol + azote_n_ppm + phosphore_p_ppm + potassium_k_ppm + matiere_organique_pct
            + capacite_retention_eau + annee_derniere_analyse,
        culture || type_sol
    FROM parcelles
    UNION ALL
    SELECT 'production', culture, rendement_t_ha,
        annee + rendement_t_ha + engrais_kg_ha + eau_irrigation_m3_ha + pesticide_l_ha + (date_recolte - date_semis),
        parcelle_id || culture || saison
    FROM production
    UNION ALL
    SELECT 'marche', culture, prix_fcfa_kg, prix_fcfa_kg + demande_index + year(semaine), culture
    FROM marche
)
SELECT sets.jeu,
    count(landed.jeu) AS nb_lignes,
    count(landed.jeu) FILTER (isfinite(numbers) IS NOT TRUE OR labels IS NULL) AS nb_incompletes,
    CASE WHEN sets.jeu <> 'meteo' THEN count(DISTINCT culture) END AS nb_cultures,
    sum(control) FILTER (isfinite(control)) AS total_controle
FROM (VALUES ('meteo'), ('parcelles'), ('production'), ('marche')) AS sets (jeu)
LEFT JOIN landed ON sets.jeu = landed.jeu
GROUP BY sets.jeu
