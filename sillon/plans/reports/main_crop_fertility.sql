-- uses: soil_fertility_index
SELECT parcelle_id, count(*) AS nb_cycles, avg(indice_fertilite_sol) AS indice_fertilite_sol
FROM production
LEFT JOIN soil_fertility_index USING (parcelle_id)
WHERE parcelle_id IS NOT NULL AND culture IN ('Maïs', 'Tomate', 'Manioc', 'Haricot', 'Sorgho')
GROUP BY parcelle_id
