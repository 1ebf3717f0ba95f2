-- uses: weather_clean
SELECT site_id, count(*) AS nb_jours, avg(temp_moy) AS temp_moy, coalesce(sum(precipitation_mm), 0) AS pluie_totale_mm,
    sum(stress_thermique)::BIGINT AS jours_stress, avg(bilan_hydrique) AS bilan_hydrique_moy
FROM weather_clean
GROUP BY site_id
