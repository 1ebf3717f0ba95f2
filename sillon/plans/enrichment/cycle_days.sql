-- uses: weather_clean
SELECT cycle_id, days.*
FROM production
JOIN weather_clean AS days ON days.site_id = production.site_id AND jour BETWEEN date_semis AND date_recolte
