-- uses: enriched_cycles
WITH results AS (
    SELECT culture, alerte_deficit_hydrique, alerte_stress_thermique, count(*) AS nb_cycles,
        avg(rendement_t_ha) AS rendement_moy, avg(marge_nette_fcfa_ha) AS marge_moy
    FROM enriched_cycles
    WHERE culture IS NOT NULL
    GROUP BY ALL
), calm AS (
    SELECT * FROM results WHERE alerte_deficit_hydrique = 0 AND alerte_stress_thermique = 0
)
SELECT results.*, results.rendement_moy / nullif(calm.rendement_moy, 0) AS rapport_rendement
FROM results
LEFT JOIN calm USING (culture)
