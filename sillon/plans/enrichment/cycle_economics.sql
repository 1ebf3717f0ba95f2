-- uses: finite_cycles finite_plots annual_crop_price
SELECT *, revenu_brut_fcfa_ha - cout_intrants_fcfa_ha AS marge_nette_fcfa_ha
FROM (
    SELECT cycle_id,
        round(rendement_t_ha::DECIMAL(19, 6) * superficie_ha::DECIMAL(19, 6), 2)::DOUBLE AS production_totale_t,
        prix_moy_fcfa_kg,
        round(rendement_t_ha::DECIMAL(19, 6) * 1000 * prix_moy_fcfa_kg::BIGINT, 0)::DOUBLE AS revenu_brut_fcfa_ha,
        round(
            350 * engrais_kg_ha::DECIMAL(19, 6)
            + 50 * eau_irrigation_m3_ha::DECIMAL(19, 6)
            + 2500 * pesticide_l_ha::DECIMAL(19, 6),
            0
        )::DOUBLE AS cout_intrants_fcfa_ha
    FROM finite_cycles
    LEFT JOIN annual_crop_price USING (culture, annee)
    LEFT JOIN finite_plots USING (parcelle_id)
)
