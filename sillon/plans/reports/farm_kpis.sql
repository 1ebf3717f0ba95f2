-- uses: plot_performance
SELECT site_id,
    round(favg(rendement_moy)::DECIMAL(38, 11), 3)::DOUBLE AS rendement_global_moy,
    round(favg(marge_moy)::DECIMAL(38, 6), 0)::DOUBLE AS marge_global_moy,
    count(DISTINCT parcelle_id) AS nb_parcelles,
    sum(nb_alertes_hydrique + nb_alertes_thermique)::BIGINT AS nb_alertes_total
FROM plot_performance
GROUP BY site_id
