-- uses: yield_boxes
SELECT * EXCLUDE (all_plots) FROM yield_boxes WHERE parcelle_id IS NOT NULL
