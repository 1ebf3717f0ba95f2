-- uses: plot_performance
SELECT site_id, parcelle_id, culture, annee,
    rank() OVER (ORDER BY rendement_moy DESC NULLS LAST) AS rang,
    rank() OVER (PARTITION BY site_id ORDER BY rendement_moy DESC NULLS LAST) AS rang_site,
    * EXCLUDE (site_id, parcelle_id, culture, annee)
FROM (
    SELECT
        * REPLACE (
            round(rendement_moy::DECIMAL(38, 11), 2)::DOUBLE AS rendement_moy,
            round(marge_moy::DECIMAL(38, 6), 2)::DOUBLE AS marge_moy,
            round(fertilite_moy::DECIMAL(38, 11), 2)::DOUBLE AS fertilite_moy
        )
    FROM plot_performance
)
