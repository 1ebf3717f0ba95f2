-- uses: raised_alerts
SELECT site_id, type_alerte, count(*) AS nb_alertes, count(DISTINCT parcelle_id) AS nb_parcelles,
    coalesce(string_agg(DISTINCT parcelle_id, ', ' ORDER BY parcelle_id), '') AS parcelles
FROM raised_alerts
GROUP BY ALL
