-- uses: raised_alerts
SELECT type_alerte, culture, annee, count(*) AS nb_alertes,
    count(DISTINCT parcelle_id) AS nb_parcelles, count(DISTINCT site_id) AS nb_sites
FROM raised_alerts
WHERE culture IS NOT NULL AND annee IS NOT NULL
GROUP BY ALL
