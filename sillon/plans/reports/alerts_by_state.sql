SELECT alerte_id, row_number() OVER (ORDER BY date_alerte DESC NULLS LAST, alerte_id) AS rang, * EXCLUDE (alerte_id)
FROM alertes
WHERE NOT resolue
