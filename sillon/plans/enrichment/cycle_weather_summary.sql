-- uses: cycle_days
SELECT cycle_id, production.site_id,
    round(avg(temp_moy::DECIMAL(18, 9))::DECIMAL(38, 12), 2)::DOUBLE AS meteo_temp_moy_cycle,
    round(max(temp_max)::DECIMAL(18, 9), 2)::DOUBLE AS meteo_temp_max_max,
    sum(stress_thermique)::INT AS meteo_jours_stress,
    round(sum(precipitation_mm::DECIMAL(18, 9)), 1)::DOUBLE AS meteo_pluie_totale_mm,
    round(avg(precipitation_mm::DECIMAL(18, 9))::DECIMAL(38, 12), 2)::DOUBLE AS meteo_pluie_moy_mm,
    round(sum(bilan_hydrique::DECIMAL(18, 9)), 1)::DOUBLE AS meteo_bilan_hydrique,
    round(sum(evapotranspiration::DECIMAL(18, 9)), 1)::DOUBLE AS meteo_etp_totale,
    round(avg(ensoleillement_h::DECIMAL(18, 9))::DECIMAL(38, 12), 2)::DOUBLE AS meteo_ensoleillement_moy_h
FROM production
LEFT JOIN cycle_days USING (cycle_id)
GROUP BY ALL
