-- uses: cycle_days
WITH running AS (
    SELECT cycle_id, jour,
        round(sum(bilan_hydrique::DECIMAL(18, 9)) OVER since_sowing, 1) AS balance,
        sum(stress_thermique) OVER since_sowing AS stress_days
    FROM cycle_days
    WINDOW since_sowing AS (PARTITION BY cycle_id ORDER BY jour)
)
SELECT cycle_id,
    min(jour) FILTER (balance < -100) AS jour_deficit,
    min(balance)::DOUBLE AS bilan_min,
    min(jour) FILTER (stress_days = 11) AS jour_stress
FROM production
LEFT JOIN running USING (cycle_id)
GROUP BY cycle_id
