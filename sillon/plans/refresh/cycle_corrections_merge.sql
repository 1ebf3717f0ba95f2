-- uses: finite_cycles cycle_csv_ingest
WITH known AS (
    SELECT *
    FROM finite_cycles
    WHERE parcelle_id IS NOT NULL AND annee IS NOT NULL AND saison IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parcelle_id, annee, saison ORDER BY cycle_id DESC) = 1
), changes AS (
    SELECT lines.* EXCLUDE (motif)
    FROM cycle_csv_ingest AS lines
    JOIN production_lignes USING (ligne_id)
    WHERE motif IS NULL
    QUALIFY row_number() OVER (PARTITION BY parcelle_id, annee, saison ORDER BY recu_le DESC, ligne_id DESC) = 1
)
SELECT parcelle_id, culture, annee, saison, site_id, date_semis, date_recolte,
    rendement_t_ha, engrais_kg_ha, eau_irrigation_m3_ha, pesticide_l_ha, cycle_id, ligne_id, changement
FROM (
    SELECT *, 'unchanged' AS changement FROM known ANTI JOIN changes USING (parcelle_id, annee, saison)
    UNION ALL BY NAME
    SELECT changes.*, cycle_id, CASE WHEN cycle_id IS NULL THEN 'inserted' ELSE 'updated' END AS changement
    FROM changes LEFT JOIN known USING (parcelle_id, annee, saison)
)
