SELECT cotation_id, marche_id, culture,
    (row_number() OVER (PARTITION BY marche_id, culture ORDER BY semaine DESC, cotation_id DESC))::INT AS rang,
    semaine, prix_fcfa_kg
FROM marche
WHERE culture IS NOT NULL AND semaine IS NOT NULL
QUALIFY rang <= 5
