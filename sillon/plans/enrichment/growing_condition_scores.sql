-- uses: cycle_days finite_plots
WITH weather AS (
    SELECT cycle_id, avg(precipitation_mm::DECIMAL(18, 9)) AS mean_rain, avg(stress_thermique) AS stress_share
    FROM cycle_days
    GROUP BY cycle_id
), scores AS (
    SELECT cycle_id,
        CASE WHEN mean_rain IS NOT NULL THEN least(greatest(mean_rain / 5, 0.5), 1.3) END AS rain,
        1 - 0.4 * stress_share AS heat,
        ph_sol * matiere_organique_pct / 21 AS soil
    FROM production
    LEFT JOIN weather USING (cycle_id)
    LEFT JOIN finite_plots USING (parcelle_id)
)
SELECT cycle_id,
    round(rain::DECIMAL(38, 12), 3)::DOUBLE AS score_meteo,
    round(heat::DECIMAL(38, 12), 3)::DOUBLE AS score_stress_thermique,
    round(soil::DECIMAL(38, 12), 3)::DOUBLE AS score_sol,
    CASE WHEN rain * heat * soil IS NOT NULL THEN least(greatest(rain * heat * soil, 0.5), 1.4) END AS score_global
FROM scores
