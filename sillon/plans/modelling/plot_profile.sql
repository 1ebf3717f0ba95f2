-- uses: enriched_cycles
SELECT parcelle_id,
    coalesce(avg(rendement_t_ha), 0) AS rendement_moy,
    coalesce(stddev_samp(rendement_t_ha), 0) AS rendement_std,
    coalesce(avg(marge_nette_fcfa_ha), 0) AS marge_moy,
    coalesce(avg(indice_fertilite_sol), 0) AS indice_sol,
    coalesce(avg(score_risque_climatique), 0) AS risque_moy,
    sum(alerte_deficit_hydrique)::BIGINT AS nb_alertes,
    first(culture ORDER BY date_semis NULLS LAST, cycle_id) FILTER (culture IS NOT NULL) AS culture
FROM enriched_cycles
WHERE parcelle_id IS NOT NULL
GROUP BY parcelle_id
