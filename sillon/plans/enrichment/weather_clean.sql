-- uses: capped_weather
SELECT
    days.* REPLACE (
        coalesce(days.temp_max, medians.temp_max) AS temp_max,
        coalesce(days.temp_min, medians.temp_min) AS temp_min,
        coalesce(days.temp_moy, medians.temp_moy) AS temp_moy,
        coalesce(days.precipitation_mm, medians.precipitation_mm) AS precipitation_mm,
        coalesce(days.evapotranspiration, medians.evapotranspiration) AS evapotranspiration
    )
FROM capped_weather AS days
JOIN (
    SELECT site_id, quantile_disc(COLUMNS('^(temp_|precipitation|evapo)'), 0.5) FROM capped_weather GROUP BY site_id
) AS medians USING (site_id)
