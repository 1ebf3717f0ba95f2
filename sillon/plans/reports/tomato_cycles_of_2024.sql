-- uses: enriched_cycles
SELECT * FROM enriched_cycles WHERE annee = 2024 AND culture = 'Tomate' ORDER BY cycle_id LIMIT 100
