-- uses: conformed_cycles
SELECT site_id, parcelle_id, culture, annee,
    avg(rendement_t_ha::DOUBLE) AS rendement_moy,
    avg(marge_nette_fcfa_ha::DOUBLE) AS marge_moy,
    avg(indice_fertilite_sol::DOUBLE) AS fertilite_moy,
    count(*) FILTER (alerte_deficit_hydrique = 1) AS nb_alertes_hydrique,
    count(*) FILTER (alerte_stress_thermique = 1) AS nb_alertes_thermique
FROM conformed_cycles
GROUP BY ALL
