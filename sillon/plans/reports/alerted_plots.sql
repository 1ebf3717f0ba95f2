-- uses: raised_alerts
SELECT site_id, type_alerte, parcelle_id, count(*) AS nb_alertes FROM raised_alerts GROUP BY ALL
