-- uses: weather_clean
SELECT site_id, jour, (row_number() OVER (PARTITION BY site_id ORDER BY jour DESC))::INT AS rang,
    * EXCLUDE (site_id, jour)
FROM weather_clean
WHERE jour BETWEEN DATE '2024-05-01' AND DATE '2024-11-30'
QUALIFY rang <= 90
