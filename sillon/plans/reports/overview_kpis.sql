-- uses: enriched_cycles
SELECT count(*) AS nb_cycles,
    count(DISTINCT culture) AS nb_cultures,
    avg(rendement_t_ha) AS rendement_moy,
    avg(marge_nette_fcfa_ha) / 1000 AS marge_moy_k,
    count(*) FILTER (alerte_deficit_hydrique = 1) AS nb_alertes_hydrique,
    count(*) FILTER (alerte_stress_thermique = 1) AS nb_alertes_thermique,
    coalesce(sum(production_totale_t::DECIMAL(38, 2)), 0)::DOUBLE AS production_totale_t
FROM enriched_cycles
