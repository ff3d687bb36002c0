-- uses: cells
-- The first known value of every cell of the three quantiles.
SELECT backtest_id, model, gsp_id, init_time, target, horizon_mins,
       CASE output_label WHEN 'forecast_mw' THEN 'pred' WHEN 'forecast_mw_plevel_10' THEN 'p10'
                         WHEN 'forecast_mw_plevel_90' THEN 'p90' END AS quantile_name,
       arg_min(hindcast, file_id) AS mw
FROM cells
WHERE hindcast IS NOT NULL AND quantile_name IS NOT NULL
GROUP BY ALL
