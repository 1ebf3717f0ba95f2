SELECT culture, semaine, avg(prix_fcfa_kg) AS prix
FROM marche
WHERE culture IS NOT NULL AND semaine IS NOT NULL AND isfinite(prix_fcfa_kg)
GROUP BY ALL
