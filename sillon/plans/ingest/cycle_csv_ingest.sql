WITH split AS (
    SELECT ligne_id, site_id, ligne,
        [
            nullif(CASE
                WHEN trim(field, ' ') LIKE '"%"' THEN trim(replace(trim(field, ' ')[2:-2], '""', '"'), ' ')
                ELSE trim(field, ' ')
            END, '')
            FOR field IN regexp_extract_all(ligne || ',', '((?:[^,"]|"[^"]*")*),', 1)
        ] AS fields
    FROM production_lignes
    WHERE NOT regexp_full_match(ligne, '\s*')
), judged AS (
    SELECT *,
        CASE
            WHEN len(fields) <> 10 OR len(string_split(ligne, '"')) % 2 = 0 THEN 'field_count'
            WHEN fields[3] IS NOT NULL
                    AND (NOT regexp_full_match(fields[3], '[+-]?\d+') OR TRY_CAST(fields[3] AS INT) IS NULL)
                OR list_bool_or([
                    NOT regexp_full_match(field, '\d{4}-\d{2}-\d{2}') OR TRY_CAST(field AS DATE) IS NULL
                    FOR field IN fields[5:6] IF field IS NOT NULL
                ])
                OR list_bool_or([
                    NOT regexp_full_match(field, '[-+.eE\d]+') OR isfinite(TRY_CAST(field AS DOUBLE)) IS NOT TRUE
                    FOR field IN fields[7:10] IF field IS NOT NULL
                ])
                THEN 'bad_value'
            WHEN fields[1] IS NULL OR fields[3] IS NULL OR fields[4] IS NULL THEN 'missing_key'
        END AS motif
    FROM split
    WHERE fields[1] IS DISTINCT FROM 'parcelle_id'
)
SELECT ligne_id, site_id,
    good[1] AS parcelle_id,
    good[2] AS culture,
    good[3]::INT AS annee,
    good[4] AS saison,
    good[5]::DATE AS date_semis,
    good[6]::DATE AS date_recolte,
    good[7]::DOUBLE AS rendement_t_ha,
    good[8]::DOUBLE AS engrais_kg_ha,
    good[9]::DOUBLE AS eau_irrigation_m3_ha,
    good[10]::DOUBLE AS pesticide_l_ha,
    motif
FROM (SELECT *, CASE WHEN motif IS NULL THEN fields END AS good FROM judged)
