SELECT 'plot_key_repeated' AS regle, parcelle_id AS cle, count(*) AS nb_lignes
FROM parcelles GROUP BY parcelle_id HAVING count(*) > 1
UNION ALL
SELECT 'weather_day_repeated', site_id || '/' || strftime(jour, '%Y-%m-%d'), count(*)
FROM meteo WHERE jour IS NOT NULL GROUP BY site_id, jour HAVING count(*) > 1
UNION ALL
SELECT 'weather_day_null', site_id::VARCHAR, count(*)
FROM meteo WHERE jour IS NULL GROUP BY site_id
UNION ALL
SELECT 'cycle_plot_unknown', parcelle_id, count(*)
FROM production ANTI JOIN parcelles USING (parcelle_id) WHERE parcelle_id IS NOT NULL GROUP BY parcelle_id
