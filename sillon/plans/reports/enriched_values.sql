-- The numeric enriched columns in long form.
-- uses: enriched_cycles
SELECT culture, colonne, value
FROM (
    SELECT culture,
        COLUMNS(* EXCLUDE (cycle_id, site_id, parcelle_id, culture, saison, date_semis, date_recolte, type_sol))::DOUBLE
    FROM enriched_cycles
) UNPIVOT INCLUDE NULLS (value FOR colonne IN (COLUMNS(* EXCLUDE (culture))))
