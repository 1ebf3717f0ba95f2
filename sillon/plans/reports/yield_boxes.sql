-- Box plot figures per crop (with a null plot) and per plot and crop.
WITH quartiles AS (
    SELECT parcelle_id, culture, grouping(parcelle_id) = 1 AS all_plots, list(rendement_t_ha) AS yields,
        quantile_cont(rendement_t_ha, 0.25) AS q1,
        quantile_cont(rendement_t_ha, 0.5) AS mediane,
        quantile_cont(rendement_t_ha, 0.75) AS q3
    FROM production
    WHERE culture IS NOT NULL AND isfinite(rendement_t_ha)
    GROUP BY GROUPING SETS ((culture), (parcelle_id, culture))
), fenced AS (
    SELECT *,
        [
            value FOR value IN yields
            IF value::DECIMAL(30, 9) BETWEEN 2.5 * q1::DECIMAL(30, 9) - 1.5 * q3::DECIMAL(30, 9)
                AND 2.5 * q3::DECIMAL(30, 9) - 1.5 * q1::DECIMAL(30, 9)
        ] AS inside
    FROM quartiles
)
SELECT all_plots, parcelle_id, culture, len(yields) AS nb_cycles, q1, mediane, q3,
    list_min(inside) AS moustache_basse, list_max(inside) AS moustache_haute, len(yields) - len(inside) AS nb_aberrants
FROM fenced
