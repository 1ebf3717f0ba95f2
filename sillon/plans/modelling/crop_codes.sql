SELECT culture, (row_number() OVER (ORDER BY culture) - 1)::INT AS culture_enc
FROM (SELECT DISTINCT culture FROM production WHERE culture IS NOT NULL)
