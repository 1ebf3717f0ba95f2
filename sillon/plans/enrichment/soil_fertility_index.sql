-- uses: finite_plots
SELECT parcelle_id, site_id,
    round((
        0.25 * ph_sol / 7
        + 0.30 * least(coalesce(azote_n_ppm, 50), 50) / 50
        + 0.20 * least(coalesce(phosphore_p_ppm, 40), 40) / 40
        + 0.15 * least(coalesce(potassium_k_ppm, 180), 180) / 180
        + 0.10 * matiere_organique_pct / 4.5
    )::DECIMAL(38, 12), 4)::DOUBLE AS indice_fertilite_sol
FROM finite_plots
