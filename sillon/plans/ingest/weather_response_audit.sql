-- uses: response_bodies weather_ingest
SELECT reponse_id, site_id,
    CASE
        WHEN statut_http IS DISTINCT FROM 200 THEN 'http_error'
        WHEN body IS NULL THEN 'bad_json'
        WHEN coalesce(len(times), 0) = 0 THEN 'no_days'
        WHEN list_bool_or([
            json_array_length(field) IS DISTINCT FROM len(times)
            FOR field IN json_extract(body, [
                '$.daily.temperature_2m_max', '$.daily.temperature_2m_min', '$.daily.temperature_2m_mean',
                '$.daily.precipitation_sum', '$.daily.precipitation_hours', '$.daily.et0_fao_evapotranspiration',
                '$.daily.windspeed_10m_max', '$.daily.sunshine_duration'
            ])
        ]) THEN 'ragged'
        ELSE 'ok'
    END AS etat,
    coalesce(real_days, 0)::INT AS nb_jours,
    (coalesce(len(times), 0) - coalesce(real_days, 0))::INT AS nb_jours_rejetes,
    premier_jour, dernier_jour
FROM response_bodies
LEFT JOIN (
    SELECT reponse_id, count(*) AS real_days, min(jour) AS premier_jour, max(jour) AS dernier_jour
    FROM weather_ingest
    GROUP BY reponse_id
) USING (reponse_id)
