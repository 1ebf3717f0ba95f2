SELECT
    * EXCLUDE (recu_le) REPLACE (
        CASE WHEN isfinite(rendement_t_ha) THEN rendement_t_ha END AS rendement_t_ha,
        CASE WHEN isfinite(engrais_kg_ha) THEN engrais_kg_ha END AS engrais_kg_ha,
        CASE WHEN isfinite(eau_irrigation_m3_ha) THEN eau_irrigation_m3_ha END AS eau_irrigation_m3_ha,
        CASE WHEN isfinite(pesticide_l_ha) THEN pesticide_l_ha END AS pesticide_l_ha
    )
FROM production
