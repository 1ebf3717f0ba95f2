WITH missing AS (
    SELECT *, jour - (row_number() OVER (PARTITION BY site_id ORDER BY jour))::INT AS run
    FROM (SELECT site_id, latitude, longitude, DATE '2023-01-01' + unnest(range(731))::INT AS jour FROM sites)
    ANTI JOIN meteo USING (site_id, jour)
)
SELECT site_id, min(jour) AS debut, max(jour) AS fin, count(*)::INT AS nb_jours, latitude, longitude
FROM missing
GROUP BY site_id, latitude, longitude, run
