SELECT DISTINCT * FROM parcelles WHERE culture = 'Maïs'
