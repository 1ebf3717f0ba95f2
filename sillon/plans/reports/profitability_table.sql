-- uses: finite_cycles cycle_economics
SELECT culture, annee, saison,
    round(avg(rendement_t_ha::DECIMAL(38, 9))::DECIMAL(38, 11), 0)::DOUBLE AS rendement_moy,
    round(coalesce(sum(production_totale_t::DECIMAL(38, 2)), 0), 0)::DOUBLE AS production_totale,
    round(avg(revenu_brut_fcfa_ha::BIGINT), 0) AS revenu_brut,
    round(avg(cout_intrants_fcfa_ha::BIGINT), 0) AS cout_intrants,
    round(avg(marge_nette_fcfa_ha::BIGINT), 0) AS marge_nette
FROM finite_cycles
JOIN cycle_economics USING (cycle_id)
WHERE culture IS NOT NULL AND annee IS NOT NULL AND saison IS NOT NULL
GROUP BY ALL
