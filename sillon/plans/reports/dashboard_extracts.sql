-- uses: overview_kpis alerted_plot_list yield_by_crop season_performance weather_kpis weekly_weather
-- uses: alerted_cycles yield_box_by_plot main_crop_fertility crop_economics profitability_table
SELECT 'overview_kpis' AS extrait, 'ensemble' AS page, count(*) AS nb_lignes FROM overview_kpis
UNION ALL SELECT 'alerted_plot_list', 'ensemble', count(*) FROM alerted_plot_list
UNION ALL SELECT 'yield_by_crop', 'ensemble', count(*) FROM yield_by_crop
UNION ALL SELECT 'season_performance', 'ensemble', count(*) FROM season_performance
UNION ALL SELECT 'weather_kpis', 'meteo', count(*) FROM weather_kpis
UNION ALL SELECT 'weekly_weather', 'meteo', count(*) FROM weekly_weather
UNION ALL SELECT 'alerted_cycles', 'meteo', count(*) FROM alerted_cycles
UNION ALL SELECT 'yield_box_by_plot', 'parcelles', count(*) FROM yield_box_by_plot
UNION ALL SELECT 'fertility_by_plot', 'parcelles', count(*) FROM main_crop_fertility
UNION ALL SELECT 'crop_economics', 'marche', count(*) FROM crop_economics
UNION ALL SELECT 'profitability_table', 'marche', count(*) FROM profitability_table
