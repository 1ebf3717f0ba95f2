-- uses: first_readings
WITH received AS (
    SELECT site_id, count(*) AS nb_recus, count(*) - count(jour) AS nb_sans_jour,
        count(jour) - count(DISTINCT jour) AS nb_doublons, count(DISTINCT jour) AS nb_jours
    FROM meteo
    GROUP BY site_id
), measures AS (
    SELECT site_id, count(value) AS known, count(*) - count(value) AS missing,
        count(*) FILTER (
            measure = 'temp_max' AND value > 50 OR measure IN ('temp_min', 'precipitation_mm') AND value < 0
        ) AS capped
    FROM first_readings
    UNPIVOT INCLUDE NULLS (value FOR measure IN (temp_max, temp_min, temp_moy, precipitation_mm, evapotranspiration))
    GROUP BY site_id, measure
)
SELECT received.*,
    coalesce(sum(capped), 0)::BIGINT AS nb_plafonnes,
    coalesce(sum(missing) FILTER (known > 0), 0)::BIGINT AS nb_imputes,
    coalesce(sum(missing) FILTER (known = 0), 0)::BIGINT AS nb_restes_nuls
FROM received
LEFT JOIN measures USING (site_id)
GROUP BY ALL
