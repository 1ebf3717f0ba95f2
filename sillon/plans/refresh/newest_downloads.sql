-- uses: weather_ingest
SELECT days.site_id, jour, reponse_id, days.* EXCLUDE (site_id, jour, reponse_id, rang)
FROM weather_ingest AS days
JOIN meteo_reponses USING (reponse_id)
QUALIFY row_number() OVER (PARTITION BY days.site_id, jour ORDER BY recu_le DESC, reponse_id DESC, rang) = 1
