-- uses: enriched_cycles
SELECT site_id, parcelle_id, culture, annee,
    avg(rendement_t_ha::DECIMAL(38, 9)) AS rendement_moy,
    avg(marge_nette_fcfa_ha::BIGINT) AS marge_moy,
    avg(indice_fertilite_sol::DECIMAL(38, 4)) AS fertilite_moy,
    count(*) FILTER (alerte_deficit_hydrique = 1) AS nb_alertes_hydrique,
    count(*) FILTER (alerte_stress_thermique = 1) AS nb_alertes_thermique
FROM enriched_cycles
GROUP BY ALL
