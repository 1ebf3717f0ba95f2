-- uses: plot_profile
SELECT parcelle_id,
    coalesce(
        (COLUMNS(* EXCLUDE (parcelle_id, culture)) - avg(COLUMNS(* EXCLUDE (parcelle_id, culture))) OVER ())
            / nullif(stddev_pop(COLUMNS(* EXCLUDE (parcelle_id, culture))) OVER (), 0),
        0
    ) AS "z_\0"
FROM plot_profile
