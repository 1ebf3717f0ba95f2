-- uses: first_readings newest_downloads
SELECT *, NULL::BIGINT AS reponse_id, 'unchanged' AS changement
FROM first_readings
ANTI JOIN newest_downloads USING (site_id, jour)
UNION ALL BY NAME
SELECT changes.* EXCLUDE (stress_thermique, bilan_hydrique, mois, semaine, saison),
    CASE WHEN known.site_id IS NULL THEN 'inserted' ELSE 'updated' END AS changement
FROM newest_downloads AS changes
LEFT JOIN first_readings AS known ON known.site_id = changes.site_id AND known.jour = changes.jour
