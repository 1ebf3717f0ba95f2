WITH seasons (annee, saison, date_semis, date_recolte) AS (
    VALUES
        (2023, 'Grande Saison Pluies', DATE '2023-05-01', DATE '2023-08-15'),
        (2023, 'Petite Saison Pluies', DATE '2023-09-01', DATE '2023-11-30'),
        (2024, 'Grande Saison Pluies', DATE '2024-05-01', DATE '2024-08-15'),
        (2024, 'Petite Saison Pluies', DATE '2024-09-01', DATE '2024-11-30')
), coverage AS (
    SELECT site_id, seasons.*, count(DISTINCT jour)::INT AS nb_jours_meteo
    FROM meteo JOIN seasons ON jour BETWEEN date_semis AND date_recolte
    GROUP BY ALL
), declared AS (
    SELECT parcelle_id, annee, saison, count(*) AS cycles FROM production GROUP BY ALL
)
SELECT parcelle_id, annee, saison, site_id, culture, date_semis, date_recolte, nb_jours_meteo,
    coalesce(cycles, 0) AS nb_declares
FROM (SELECT DISTINCT parcelle_id, site_id, culture FROM parcelles)
JOIN coverage USING (site_id)
LEFT JOIN declared USING (parcelle_id, annee, saison)
