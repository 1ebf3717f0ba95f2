SELECT *, nb_cycles / sum(nb_cycles) OVER (PARTITION BY culture) AS proportion
FROM (
    SELECT culture,
        CASE
            WHEN rendement_t_ha < 5 THEN 'Faible' WHEN rendement_t_ha < 20 THEN 'Moyen' ELSE 'Élevé'
        END AS niveau_performance,
        count(*) AS nb_cycles
    FROM production
    WHERE culture IS NOT NULL AND isfinite(rendement_t_ha)
    GROUP BY ALL
)
