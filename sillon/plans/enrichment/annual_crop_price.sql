SELECT culture, year(semaine)::INT AS annee,
    round(avg(price::DECIMAL(38, 9))::DECIMAL(38, 10), 0)::DOUBLE AS prix_moy_fcfa_kg,
    count(price) AS nb_cotations
FROM (SELECT *, CASE WHEN isfinite(prix_fcfa_kg) THEN prix_fcfa_kg END AS price FROM marche)
WHERE culture IS NOT NULL AND semaine IS NOT NULL
GROUP BY ALL
