-- uses: cycle_economics
SELECT culture,
    avg(revenu_brut_fcfa_ha) / 1000 AS revenu_moy_k,
    avg(cout_intrants_fcfa_ha) / 1000 AS cout_moy_k,
    avg(marge_nette_fcfa_ha) / 1000 AS marge_moy_k
FROM production
JOIN cycle_economics USING (cycle_id)
WHERE culture IS NOT NULL
GROUP BY culture
